"""Spelling variants: words one letter apart, each led to the more frequent form.

Of two words one edit apart, one half is the same. So words are dealt to tasks
by their first and by their last half, and sorted there. Words that follow
each other in a sorted list begin alike: a row of the edit matrix is computed
once for all words that share a beginning, and the whole range is skipped once
that beginning is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.components import relabelled
from churnwise.llm.tables import stored, stored_small, whole_groups

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 6, 5
FORM_RATIO = 5  # how much more frequent a word's form must be
STATES = 1 << 20  # rows of edit matrices held at once


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters; A to Z count as a to z. A null text has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    """Words of at least LEAST_LETTERS letters that occur at least LEAST_COUNT times: word, n."""
    long = words.where(F.length("word") >= LEAST_LETTERS)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def pairs_in_sorted(letters: np.ndarray, sizes: np.ndarray, group: np.ndarray, alike: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, among sorted rows of one group with ``alike`` equal first letters.

    ``letters`` has one column more than the shorter words have letters, with
    zeros after a word's end. The first row of each pair is such a shorter word.
    """
    n, m = len(letters), letters.shape[1] - 1
    differ = letters[1:] != letters[:-1]
    shared = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), m + 1)])
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    shared[starts] = 0
    ends = np.append(starts[1:], n)
    ask = np.flatnonzero(sizes == m)
    home = np.searchsorted(starts, ask, side="right") - 1
    padded = np.concatenate([letters, np.full((n, 2), np.iinfo(np.uint32).max, np.uint32)], axis=1)
    padded[np.arange(n), sizes] = np.iinfo(np.uint32).max  # nothing equals a letter past the end
    # Ranges of words with equal first letters begin where fewer are shared with the word before.
    begins = {depth: np.flatnonzero(shared <= depth) for depth in range(alike, m + 1)}
    found = []
    weight = np.cumsum((ends - starts)[home])
    for part in np.split(np.arange(len(ask)), np.searchsorted(weight, np.arange(STATES, weight[-1] if len(weight) else 0, STATES))):
        q, lo, hi = ask[part], starts[home[part]], ends[home[part]]
        ahead, level, behind = (np.full(len(q), x, np.int8) for x in (1, 0, 1))
        for depth in range(alike, m + 1):
            if depth == m:  # words that end here come first in their range
                whole = (sizes[lo] == m) & (level <= 1)
                found.append((q[whole & (q < lo)], lo[whole & (q < lo)]))
                lo = lo + (sizes[lo] == m)
                q, lo, hi, ahead, level, behind = (x[lo < hi] for x in (q, lo, hi, ahead, level, behind))
            first, last = np.searchsorted(begins[depth], lo, side="right"), np.searchsorted(begins[depth], hi)
            count = last - first + 1
            own = np.repeat(np.arange(len(q)), count)
            step = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            at = np.append(begins[depth], n)[np.maximum(first[own] + step - 1, 0)]
            below = np.where(step == 0, lo[own], at)
            above = np.where(step == count[own] - 1, hi[own], np.append(begins[depth], n)[np.minimum(first[own] + step, len(begins[depth]))])
            q, letter = q[own], letters[below, depth]
            # One more letter of the range: the matrix within one step of its diagonal.
            behind_next = np.minimum(behind[own] + (padded[q, depth - 1] != letter), level[own] + 1)
            level_next = np.minimum(np.minimum(level[own] + (padded[q, depth] != letter), ahead[own] + 1), behind_next + 1)
            ahead_next = np.minimum(ahead[own] + (padded[q, depth + 1] != letter), level_next + 1)
            near = np.minimum(np.minimum(behind_next, level_next), ahead_next) <= 1
            q, lo, hi, ahead, level, behind = (x[near] for x in (q, below, above, ahead_next, level_next, behind_next))
        longer = behind <= 1
        found.append((q[longer], lo[longer]))
    return np.concatenate([a for a, _ in found] or [ask]), np.concatenate([b for _, b in found] or [ask])


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of different words one inserted, deleted or replaced letter apart: a, b; each pair once or twice."""
    size = F.length("word")
    sides = []
    for text, half, backwards in ((F.col("word"), F.floor(F.col("m") / 2), False), (F.reverse("word"), F.ceil(F.col("m") / 2), True)):
        # A word meets words of its own length, and as the longer one those of one letter less.
        dealt = counts.select("word", F.explode(F.array(size, size - 1)).alias("m")).where(F.col("m") >= LEAST_LETTERS)
        sides.append(dealt.select("m", F.lit(backwards).alias("backwards"), half.cast("int").alias("alike"), text.alias("text")))
    dealt = sides[0].unionAll(sides[1]).withColumn("part", F.expr("substring(text, 1, alike)"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> pa.RecordBatch:
            m, backwards, alike = (rows.column(c)[0].as_py() for c in ("m", "backwards", "alike"))
            texts = rows.column("text").to_pylist()
            letters = np.frombuffer("".join(t.ljust(m + 1, "\0") for t in texts).encode("utf-32-le"), np.uint32).reshape(-1, m + 1)
            group = np.concatenate([[0], np.cumsum((letters[1:, :alike] != letters[:-1, :alike]).any(axis=1))])
            found = pairs_in_sorted(letters, np.fromiter(map(len, texts), np.int64), group, alike)
            turn = -1 if backwards else 1
            return pa.RecordBatch.from_arrays([pa.array([texts[i][::turn] for i in side.tolist()], pa.string()) for side in found], names=["a", "b"])

        for rows in whole_groups(batches, ["m", "backwards"], ["m", "backwards", "part"]):
            yield pairs(rows)

    keys = ["m", "backwards", "part"]
    return dealt.repartition(*keys).sortWithinPartitions("m", "backwards", "text").mapInArrow(compare, "a string, b string")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Lead each word to its more frequent form.

    ``counts`` has one row for each word with its number of occurrences, n.
    Returns word, n, n_near (words one letter apart), form (the most frequent
    of these, the first in code-point order among equals, if it occurs at
    least FORM_RATIO times as often; else null), form_n (its occurrences) and
    root (where forms lead in the end; the word itself without a form).

    An empty table gives an empty result. Other columns are not read.
    """
    counts = stored(counts.select("word", "n"), "spelling-words")
    pairs = stored(near_words(counts), "spelling-pairs")
    both = pairs.unionAll(pairs.select("b", "a")).distinct()
    known = both.join(counts.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = F.min(F.struct((-F.col("b_n")).alias("order"), F.col("b").alias("word")))
    near = known.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    leads = -F.col("best.order") >= FORM_RATIO * F.col("n")
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.order")).alias("form_n")),
        "spelling-forms",
    )
    # Forms are ever more frequent, so chains are short; each pass follows them twice as far.
    roots = stored_small(found.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("root")), "spelling-roots")
    while not roots.join(roots.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
        roots = stored_small(relabelled(roots, ["root"], roots), "spelling-roots")
    return relabelled(found.withColumn("root", F.col("word")), ["root"], roots).select("word", "n", "n_near", "form", "form_n", "root")
