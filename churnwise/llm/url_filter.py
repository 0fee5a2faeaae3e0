"""URL rules, compiled into cascades of Bloom filters.

A cascade answers exactly whether a key of a known universe is on a list,
without a join. The first filter holds the listed keys; the second those of the
universe that the first one lets through wrongly; the third the listed keys
that the second one lets through; and so on, until a filter makes no mistake.

Here the listed keys are rules, a host and the start of a path each. The
universe is every such key that a URL of the corpus could match. So the filters
grow with the list of rules and hardly with the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored

PROBES = 4
BITS_PER_KEY = 32  # lets one wrong key in about 5,000 through


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A to Z in lower case; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """All keys under which a rule for this host and path could be listed.

    These are the host and its parent domains, each with the starts of the
    path; only as many labels and such lengths as some rule has.
    """
    most = max((rule.host.count(".") + 1 for rule in rules), default=0)
    lengths = sorted({len(rule.path) for rule in rules})
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.filter(F.array(*[F.lit(n) for n in range(1, most + 1)]), lambda n: n <= F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def key_hash(key: Column, level: int) -> Column:
    """A hash of a key that is a different one on each level."""
    return F.xxhash64(F.lit(level), key)


class Filter(NamedTuple):
    """One level: a bit array that may let wrong keys through, but keeps out no right one."""

    bits: np.ndarray  # uint64 words
    size: int  # number of bits

    def lets_through(self, hashes: np.ndarray) -> np.ndarray:
        first, step = hashes & 0x7FFFFFFF, (hashes >> 32) & 0x7FFFFFFF | 1
        passed = np.ones(len(hashes), bool)
        for i in range(PROBES):
            at = (first + i * step) % self.size
            passed &= (self.bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        return passed


def build_filter(keys: DataFrame, level: int, bits_per_key: int) -> Filter:
    """Set the bits of all keys; Spark merges them into 64-bit words before the driver gets them."""
    size = max(64, -(-keys.count() * bits_per_key // 64) * 64)
    h = key_hash(F.col("key"), level)
    first, step = h.bitwiseAND(F.lit(0x7FFFFFFF)), F.shiftright(h, 32).bitwiseAND(F.lit(0x7FFFFFFF)).bitwiseOR(F.lit(1))
    at = keys.select(F.explode(F.array(*[(first + step * i) % size for i in range(PROBES)])).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("mask")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[words["word"].to_numpy()] = words["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return Filter(bits, size)


def listed_keys(filters: list[Filter], keys: Column, level: int = 0) -> Column:
    """Those of an array of keys that are on the cascade's list; exact for keys of its universe.

    The first filter that stops a key decides: an even one holds listed keys,
    so the key isn't listed; an odd one holds the others, so it is. ``level``
    is that of the first filter given.
    """

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            hashes = batch.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(filters))
            found, open_ = np.zeros(len(hashes), bool), np.ones(len(hashes), bool)
            for i, one in enumerate(filters):
                open_[open_] = one.lets_through(hashes[open_, i])
                if i % 2 == 0:
                    found |= open_
                else:
                    found &= ~open_
            sizes = batch.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *sizes])
            places = np.arange(len(found)) - np.repeat(ends[:-1], sizes)
            listed = np.cumsum([0, *found])[ends]
            yield pa.ListArray.from_arrays(pa.array(listed.astype(np.int32)), pa.array(places[found].astype(np.int32)))

    hashes = F.transform(keys, lambda key: F.array(*[key_hash(key, level + i) for i in range(len(filters))]))
    return F.transform(F.arrow_udf(judge, "array<int>")(hashes), lambda place: F.get(keys, place))


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY) -> list[Filter]:
    """Filters that tell listed keys from all others of a universe; both have the column ``key``.

    Of the universe, only keys that the first filter lets through are kept.
    """

    def let_through(keys: DataFrame) -> DataFrame:
        return keys.select(F.explode(listed_keys(filters[-1:], F.array("key"), len(filters) - 1)).alias("key"))

    filters = [build_filter(listed, 0, bits_per_key)]
    wanted = stored(let_through(universe).distinct().join(listed, "key", "left_anti"), "cascade-level")
    others = listed
    while not wanted.isEmpty():
        filters.append(build_filter(wanted, len(filters), bits_per_key))
        wanted, others = stored(let_through(others), "cascade-level"), wanted
    return filters


def judge_urls(pages: DataFrame, rules: list[UrlRule], bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL.

    A rule fits its host and all subdomains, below its path; the longest one
    wins. Blocking and allowing rules are compiled into a Bloom filter cascade
    each, and these find the rules that fit. An address without a rule is
    allowed.

    Tasks get all filters: four bytes for each rule, and as much for each key
    of the corpus that the first filter lets through wrongly, about one in
    5,000 with the standard ``bits_per_key``.

    A null URL, or one without ``://``, has an empty host and path, no rule and
    the verdict ``allow``. Repeated rows are repeated. Returns page_id, host,
    path, rule and verdict.
    """
    spark = pages.sparkSession
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    read = read.withColumn("keys", rule_keys(F.col("host"), F.col("path"), rules))
    universe = read.select(F.explode("keys").alias("key"))
    for verdict in ("block", "allow"):
        own = [(rule.host + rule.path,) for rule in rules if rule.verdict == verdict]
        filters = build_cascade(spark.createDataFrame(own, "key string").distinct(), universe, bits_per_key)
        fitting = F.transform(listed_keys(filters, F.col("keys")), lambda key: F.struct(F.length(key).alias("length"), key.alias("key")))
        read = read.withColumn(verdict, F.array_max(fitting))
    rule = F.greatest("block", "allow")
    return read.select(
        "page_id", "host", "path", rule["key"].alias("rule"),
        F.when(rule == F.col("block"), "block").otherwise("allow").alias("verdict"),
    )
