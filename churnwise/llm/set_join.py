"""Similarity join of shingle sets by partitions of the universe.

All shingles are dealt into segments by a hash. Two similar sets differ in a
limited number of shingles, so most segments of one equal those of the other.
A set is indexed under just enough of its segments, the rarest first, that two
similar sets must share one. Small sets have too few shingles for that; they
have half as many segments, indexed with every single shingle left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import relabelled
from churnwise.llm.linking import in_cells, linked
from churnwise.llm.near_duplicates import SEEDS, shingle_sets
from churnwise.llm.tables import stored, stored_small, whole_groups
from churnwise.llm.words import mixed

BAND = 2  # each size band ends at this many times its start
SPARE = 1.25  # segments for each one that must be indexed
FEW = 3  # with no more differing shingles than this, segments are indexed with one left out
COUNTERS = 1 << 18
PARITY_CELL = 1 << 22  # shingles of the documents whose parities one cell compares
FIRST = 16  # one key in so many joins most copies before the others are looked at


def band_edges(largest: int) -> np.ndarray:
    """Where size bands begin: 1, then BAND times as much each."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


def shingle_costs(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in the corpus, in a table of COUNTERS counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), size)])
            total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    costs = np.zeros(COUNTERS, np.int64)
    rows = docs.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    costs[rows.column("counter").to_numpy()] = rows.column("n").to_numpy()
    return costs


def segment_keys(found: np.ndarray, band: int, most: int, percent: int, costs: np.ndarray) -> np.ndarray:
    """Keys of one set under the layout of a size band whose largest set has ``most`` shingles.

    The band names the smaller set of a pair. Two similar sets differ in at
    most ``(100 - percent) / percent`` of the smaller one's shingles, so each
    needs one more key than that, under an order that all sets share.
    """
    differ, own_differ = (n * (100 - percent) // percent for n in (most, min(most, len(found))))
    if not own_differ:
        return found[:0]  # equal sets only
    few = differ <= FEW
    segments = differ // 2 + 1 if few else int(np.ceil(SPARE * (differ + 1)))
    own = mixed(found ^ SEEDS[band % len(SEEDS)])
    home = (own % np.uint64(segments)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    present, starts = np.unique(home[order], return_index=True)
    values = mixed(own + np.uint64(band))
    sums = np.zeros(segments, np.uint64)
    sums[present] = np.add.reduceat(values[order], starts)
    name = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    if few:  # at least one segment differs in at most one shingle
        return np.concatenate([mixed(sums ^ name), mixed((sums[home] - values) ^ name[home])])
    cost = np.full(segments, np.iinfo(np.int64).max)  # empty segments are the most common ones
    cost[present] = np.minimum.reduceat(costs[(found % np.uint64(COUNTERS)).astype(np.int64)][order], starts)
    keys = mixed(sums ^ name)
    return keys[np.lexsort([keys, cost])[: own_differ + 1]]


def indexed_sets(docs: DataFrame, size: int, percent: int, costs: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of each set (low, high), and all keys that it is indexed under."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = band_edges(1 << 10)
        for batch in batches:
            facts, keys = [], []
            for found in shingle_sets(batch.column("text"), size):
                n, own = len(found), []
                if n >= edges[-1]:
                    edges = band_edges(2 * n)
                if n:
                    # A partner may be smaller; each pair uses the layout of its smaller set.
                    low, high = np.searchsorted(edges, [-(-n * percent // 100), n], side="right") - 1
                    own = [segment_keys(found, b, int(edges[b + 1]) - 1, percent, costs) for b in range(int(low), int(high) + 1)]
                keys.append(np.unique(np.concatenate(own)) if own else found)
                facts.append((n, *(x.sum(dtype=np.uint64).astype(np.int64) for x in (found, mixed(found ^ SEEDS[0])))))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array([f[i] for f in facts], pa.int64()) for i in range(3)], listed], names=["doc_id", "n_shingles", "low", "high", "keys"]
            )

    return docs.mapInArrow(read, "doc_id bigint, n_shingles bigint, low bigint, high bigint, keys array<bigint>")


def groups_apart(index: DataFrame, roots: DataFrame, one_in: int = 1) -> DataFrame:
    """Documents that share a key with one of another root: key, doc_id, n_shingles.

    ``roots`` has doc_id and root of the documents to look at. Only one in so many of all keys counts.
    """
    keys = F.explode(F.filter("keys", lambda k: k % one_in == 0)).alias("key")
    keyed = index.select("doc_id", "n_shingles", "keys").join(roots, "doc_id").select("doc_id", "n_shingles", "root", keys)
    # Documents that share a passage share many keys; of groups with equal members, one is enough.
    digest = F.xxhash64("doc_id")
    members = [F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(digest, 32)).alias("a"), F.sum(digest.bitwiseAND(0xFFFFFFFF)).alias("b")]
    apart = keyed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"), *members).where("least <> most")
    apart = apart.groupBy("n", "a", "b").agg(F.min("key").alias("key")).select("key")
    # Stored first, so that Spark knows how small it is before it chooses the join.
    return stored(keyed.drop("root").join(stored_small(apart, "join-apart"), "key"), "join-groups")


def parities(found: np.ndarray) -> bytes:
    """A bit for each of some buckets, about as many as the set has shingles: whether an odd number falls in.

    Two sets differ in at least as many shingles as their bits differ.
    """
    buckets = max(64, 1 << (len(found) - 1).bit_length())
    odd = np.bincount((mixed(found ^ SEEDS[1]) % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def plain_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the whole sorted set of shingle hashes, eight bytes each, and its parities."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), size))
            columns = [pa.array([f(s) for s in found], pa.binary()) for f in (np.ndarray.tobytes, parities)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "shingles", "parities"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, shingles binary, parities binary")


def near_another(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members of groups whose parities allow a similar set in their group that they are not joined with yet."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["key", "i", "j"]
        for cell in whole_groups(batches, keys, keys):
            sizes, roots, part = (np.asarray(cell.column(name)) for name in ("n_shingles", "root", "part"))
            bits = [np.frombuffer(x, np.uint8) for x in cell.column("parities").to_pylist()]
            width, near = np.array([len(b) for b in bits]), np.zeros(len(bits), bool)
            across = cell.column("i")[0] != cell.column("j")[0]
            for w in np.unique(width).tolist():
                # Similar sets are at most twice as large; the wider one's halves fold onto each other.
                at = np.flatnonzero((width == w) | (width == 2 * w))
                folded = np.stack([bits[i] if width[i] == w else bits[i][:w] ^ bits[i][w:] for i in at.tolist()]).view(np.uint64)
                for k in np.flatnonzero(width[at] == w).tolist():
                    others = (roots[at] != roots[at[k]]) & (np.minimum(sizes[at], sizes[at[k]]) * 100 >= np.maximum(sizes[at], sizes[at[k]]) * percent)
                    if across:
                        others &= part[at] != part[at[k]]
                    others = np.flatnonzero(others)
                    differ = np.bitwise_count(folded[others] ^ folded[k]).sum(axis=1, dtype=np.int64)
                    others = others[differ * (100 + percent) <= (sizes[at[others]] + sizes[at[k]]) * (100 - percent)]
                    near[at[others]] = True
                    near[at[k]] |= len(others) > 0
            yield pa.RecordBatch.from_arrays([cell.column(name).combine_chunks().filter(pa.array(near)) for name in ("key", "doc_id")], names=["key", "doc_id"])

    sizes = groups.select("doc_id", "n_shingles").distinct()
    found = in_cells(groups, sets.select("doc_id", "parities").join(sizes, "doc_id"), PARITY_CELL).mapInArrow(compare, "key bigint, doc_id bigint")
    return groups.join(stored_small(found.distinct(), "join-near"), ["key", "doc_id"], "left_semi")


def similar_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Join all documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row for each input row: doc_id, n_shingles (size of its set)
    and component_id, the smallest doc_id that links lead to, its own included.
    No link is missed, and each is confirmed on full sets.

    A text with fewer words than a shingle is one shingle; a null text, or
    one without words, has an empty set and is linked with nothing. Rows that
    repeat a doc_id are separate documents with the same component. An empty
    table gives an empty result. Other columns are neither read nor returned.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    index = stored(indexed_sets(docs, shingle_words, percent, shingle_costs(docs, shingle_words)), "join-index")
    same = ["n_shingles", "low", "high"]
    first = stored_small(index.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("component_id")), "join-first")
    # Of equal sets, one is looked at. A doc_id may stand for several rows.
    own, roots = first.select(F.col("component_id").alias("doc_id"), F.col("component_id").alias("root")).distinct(), None
    for one_in in (FIRST, 1):
        groups = groups_apart(index, stored_small(own if roots is None else relabelled(own, ["root"], roots), "join-roots"), one_in)
        if not groups.isEmpty():
            wanted = stored_small(groups.select("doc_id").distinct(), "join-wanted")
            sets = stored(plain_sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words), "join-sets")
            roots = linked(groups, sets, percent, known=roots, stars_only=one_in > 1, narrowed=partial(near_another, sets=sets, percent=percent))
    found = index.select("doc_id", *same).join(first, same, "left")
    if roots is not None:
        found = relabelled(found, ["component_id"], roots)
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
