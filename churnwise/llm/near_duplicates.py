"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its word shingles. Its sketch deals the shingles'
hashes into buckets and stores, for each bucket's smallest hash, the number of
leading zeros and some of the bits after them: two bytes instead of eight.
Bands of such registers find candidates, the share of equal registers (less
the expected accidents) estimates their similarity, and the full sets confirm
it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import relabelled
from churnwise.llm.linking import Filter, linked
from churnwise.llm.tables import stored
from churnwise.llm.words import mixed, shingles, word_chunks

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA = 10
SEEDS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64))
#: How far below the threshold an estimate may lie before a pair is given up:
#: over five standard deviations of the share of equal registers.
SLACK = 0.2


def packed(values: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one, as 16-bit registers."""
    part, exponent = np.frexp(values.astype(np.float64) + 1)
    return ((np.clip(64 - exponent, 0, 63) << MANTISSA) | ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64)).astype("<u2")


def sketch(found: np.ndarray) -> np.ndarray:
    """Registers of a sorted set of hashes.

    A bucket without a hash takes the smallest one of the whole set under an
    order of its own, so that small sets compare as well as large ones.
    """
    bucket = mixed(found) % np.uint64(REGISTERS)
    full, first = np.unique(bucket, return_index=True)
    least = np.zeros(REGISTERS, np.uint64)
    least[full.astype(np.int64)] = found[first]
    empty = np.setdiff1d(np.arange(REGISTERS), full.astype(np.int64), assume_unique=True)
    if len(empty):
        least[empty] = mixed(found[None, :] ^ SEEDS[empty][:, None]).min(axis=1)
    return packed(least)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes."""
    for words in word_chunks(texts):
        hashes, text = shingles(words, size)
        ends = np.searchsorted(text, np.arange(len(words.starts)))
        for lo, hi in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(hashes[lo:hi])


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set (low, high), and its registers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high, registers = [], [], [], []
            for found in shingle_sets(batch.column("text"), size):
                n.append(len(found))
                low.append(int(found.sum(dtype=np.uint64).astype(np.int64)))
                high.append(int(mixed(found ^ SEEDS[0]).sum(dtype=np.uint64).astype(np.int64)))
                registers.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(x, pa.int64()) for x in (n, low, high)], pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "low", "high", "registers"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, "doc_id bigint, n_shingles bigint, low bigint, high bigint, registers binary")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, registers and the whole sorted set of shingle hashes, eight bytes each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), size))
            columns = [[sketch(s).tobytes() if len(s) else None for s in found], [s.tobytes() for s in found]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, pa.binary()) for x in columns]], names=["doc_id", "registers", "shingles"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, "doc_id bigint, registers binary, shingles binary")


def estimated_similarity(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of registers equal to those in each row of ``others``, less accidents.

    Different smallest hashes share their leading zeros in about a third of
    all cases, and then agree in the bits after them once in 2**MANTISSA.
    """
    accident = 1 / 3 / (1 << MANTISSA)
    return ((others == registers).mean(axis=1) - accident) / (1 - accident)


def likely_links(percent: int) -> Filter:
    """Which documents of a group may be similar, by their registers."""

    def prepare(registers: np.ndarray) -> Callable[[np.ndarray, int], np.ndarray]:
        bands = registers.reshape(-1, BANDS, ROWS)
        home = (bands == bands[0]).all(axis=(0, 2)).argmax()  # the band that made this group

        def among(others: np.ndarray, one: int) -> np.ndarray:
            # A pair that shares several bands is compared in the group of the first one only.
            first = (bands[others] == bands[one]).all(axis=2).argmax(axis=1)
            return (first == home) & (estimated_similarity(registers[one], registers[others]) >= percent / 100 - SLACK)

        return among

    return prepare


def linked_documents(docs: DataFrame, unique: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Components of the similarity links between documents with different sets: node, root."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.expr("registers").substr(i * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    dealt = stored(unique.select("doc_id", "n_shingles", F.explode(bands).alias("key")), "near-bands")
    shared = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    groups = stored(dealt.join(shared, "key"), "near-groups")
    sets = stored(full_sets(docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi"), size), "near-sets")
    return linked(groups, sets, percent, likely_links(percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row for each input row: doc_id, n_shingles (size of its set),
    component_id (the smallest doc_id that links lead to, its own included)
    and kept (whether it is that document). Links are confirmed on full sets.

    A text with fewer words than a shingle is one shingle; a null text, or
    one without words, has an empty set and is linked with nothing. Rows that
    repeat a doc_id are separate documents with the same component. An empty
    table gives an empty result. Other columns are neither read nor returned.

    Documents with equal sets are joined by a digest first, and only one of
    them is compared with others. A pair of exactly ``percent`` = 80 shares no
    band, and is missed, about once in 300,000 cases.
    """
    drawn = stored(sketches(docs, shingle_words), "near-sketches")
    same = ["n_shingles", "low", "high"]
    filled = drawn.where("n_shingles > 0")
    unique = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "near-unique")
    roots = linked_documents(docs, unique, shingle_words, percent)
    first = unique.select(*same, F.col("doc_id").alias("component_id"))
    found = drawn.select("doc_id", *same).join(first, same, "left")
    if roots is not None:
        found = relabelled(found, ["component_id"], roots)
    own = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))
