"""Benchmark passages in documents, found by SimHash fingerprints.

A passage can only resemble a benchmark item if the two share a run of words.
Such runs fix where a window of the item's length may lie. Each window gets a
64-bit SimHash of its word shingles; fingerprints within a Hamming radius of an
item's are found through blocks of bits, and the similarity of the weighted
shingles confirms the match. All steps are built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.tables import stored

SHINGLE = 5
BITS = 64
#: Passages with a similarity of 0.8 differ in 10 of 64 bits on average, and in over 20 about once in 10,000 cases.
RADIUS = 20
GAPS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), GAPS), "")


def shingle_hashes(found: Column) -> Column:
    """A hash of each run of five words; of the whole sequence if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (SHINGLE - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, SHINGLE)))


def weighted_shingles(found: Column) -> Column:
    """Distinct shingles as (hash, weight); the weight is the number of letters, so that short common words count less."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (SHINGLE - 1), F.lit(1)))
    run = lambda i: F.slice(found, i, SHINGLE)
    return F.array_distinct(F.transform(starts, lambda i: F.struct(F.xxhash64(run(i)).alias("hash"), F.length(F.array_join(run(i), "")).alias("weight"))))


def total_weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])


def simhash(shingles: Column) -> Column:
    """The 64-bit fingerprint: each bit is the weighted majority among the shingles' hashes."""

    def majority(bit: Column) -> Column:
        vote = lambda s: s["weight"] * (F.call_function("getbit", s["hash"], bit) * 2 - 1).cast("int")
        return F.aggregate(shingles, F.lit(0), lambda total, s: total + vote(s)) > 0

    bits = F.sequence(F.lit(0), F.lit(BITS - 1))
    one = lambda bit: F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda found, bit: found.bitwiseOR(F.when(majority(bit), one(bit)).otherwise(F.lit(0).cast("bigint"))))


def blocks(fingerprint: Column) -> Column:
    """RADIUS + 1 blocks of bits as (number, value).

    Two fingerprints that differ in at most RADIUS bits agree in one block at
    least, as the differing bits can't touch all of them.
    """
    edges = [i * BITS // (RADIUS + 1) for i in range(RADIUS + 2)]
    part = lambda lo, hi: F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
    return F.array(*[F.struct(F.lit(i).alias("number"), part(lo, hi).alias("value")) for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True))])


def fingerprinted(windows: DataFrame) -> DataFrame:
    """Add the shingles, fingerprint and blocks of the column ``words``."""
    return (
        windows.withColumn("n_words", F.size("words")).withColumn("shingles", weighted_shingles(F.col("words"))).drop("words")
        .withColumn("fingerprint", simhash(F.col("shingles")))
    )


def item_windows(docs: DataFrame, items: DataFrame, at_once: int) -> DataFrame:
    """doc_id and places (start, length, size) where a window may resemble an item of ``length`` words.

    Where an item would begin before the document does, one window has the
    item's full length and one ends where the item would end. Benchmark shingles are sent to all tasks, ``at_once`` at most; a larger
    benchmark takes several passes.
    """
    own = items.select(F.size("words").alias("length"), F.posexplode(shingle_hashes(F.col("words"))).alias("offset", "hash")).distinct()
    own = stored(own, "benchmark-shingles")
    passes = max(1, -(-own.count() // at_once))
    runs = docs.select("doc_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = runs.select("doc_id", F.posexplode(shingle_hashes(F.col("words"))).alias("place", "hash"))
    found = []
    for i in range(passes):
        part = own.where(F.pmod("hash", F.lit(passes)) == i)
        hits = runs.join(F.broadcast(part), "hash")
        found.append(stored(hits.select("doc_id", (F.col("place") - F.col("offset")).alias("begin"), "length").distinct(), "benchmark-places"))
    places = found[0]
    for more in found[1:]:
        places = places.unionAll(more)
    sizes = F.array_distinct(F.array(F.col("length"), F.col("length") + F.least(F.col("begin"), F.lit(0))))
    places = places.select("doc_id", F.greatest(F.col("begin"), F.lit(0)).alias("start"), "length", F.explode(sizes).alias("size"))
    return places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "size")).alias("places"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, at_once: int = 500_000) -> DataFrame:
    """Passages of documents that repeat a benchmark item, exactly or nearly.

    Returns doc_id, item_id, first_word (its place in the document, from 0),
    n_words and similarity: the weight of the five-word shingles that passage
    and item share, divided by that of all their shingles, at least
    ``similarity``. Of overlapping windows that match the same item, all are
    returned. A passage that the document's start or end cuts short is compared
    with the whole item. Letter case doesn't matter.

    Null and empty texts and items match nothing. Items or texts of fewer than
    five words match as a whole only. Repeated rows give one result for each
    place; other columns are neither read nor returned.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    near = item_windows(docs, items, at_once).withColumnRenamed("doc_id", "_id")
    texts = docs.select("doc_id", "text").join(near, F.col("doc_id") == F.col("_id"))
    cut = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), F.slice(F.col("words"), p["start"] + 1, p["size"]).alias("words")))
    windows = texts.select("doc_id", "places", words(F.col("text")).alias("words")).select("doc_id", F.explode(cut).alias("w"))
    windows = stored(fingerprinted(windows.select("doc_id", F.col("w.start").alias("first_word"), "w.length", F.col("w.words").alias("words"))), "benchmark-windows")
    known = stored(fingerprinted(items), "benchmark-items")

    keyed = lambda df, *names: df.select(*names, "n_words", "fingerprint", F.explode(blocks(F.col("fingerprint"))).alias("block"))
    a = keyed(windows, "doc_id", "first_word", "length")
    b = keyed(known, "item_id").withColumnsRenamed({"fingerprint": "own", "n_words": "length"})
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("own"))) <= RADIUS
    pairs = a.join(b, ["length", "block"]).where(close).select("doc_id", "first_word", "length", "n_words", "item_id").distinct()
    both = pairs.join(windows.drop("fingerprint"), ["doc_id", "first_word", "length", "n_words"]).join(known.select("item_id", F.col("shingles").alias("own")), "item_id")
    shared = total_weight(F.array_intersect("shingles", "own"))
    score = shared / (total_weight(F.col("shingles")) + total_weight(F.col("own")) - shared)
    return both.withColumn("similarity", score).where(F.col("similarity") >= similarity).select("doc_id", "item_id", "first_word", "n_words", "similarity").distinct()
