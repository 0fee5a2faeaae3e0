"""Runs of repeated words: stretches in which a phrase follows itself again and again.

Suffixes that begin with the same words form classes. Uniting these classes
from the longest common beginning to the shortest, two positions that become
neighbours in a class while their distance is at most that length start a run:
the words between them repeat at once. Only stretches that may hold a run are
looked at in this way, which a quick test on word triples finds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.words import mixed, text_chunks, word_places

LEAST_WORDS, LEAST_REPEATS = 6, 4
GRAM = 3  # words whose earlier occurrence the quick test looks for


def repeat_distances(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How far back each run of GRAM words last began in the same text; very far if it never did."""
    n = len(words) - GRAM + 1
    far = np.full(max(n, 0), np.iinfo(np.int64).max)
    if n < 2:
        return far
    grams = text[:n].astype(np.uint64)
    for i in range(GRAM):
        grams = mixed(grams) + words[i : i + n]
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    far[order[1:][same]] = np.diff(order)[same]
    far[text[:n] != text[GRAM - 1 :]] = np.iinfo(np.int64).max
    return far


def likely_stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches (start, end) that hold every run of LEAST_REPEATS periods in full.

    In a run of period q, all triples but the first q began at most q words
    earlier. So for each power of two s, periods from s / 2 to s leave a long
    enough row of triples that began at most s words earlier.
    """
    back = repeat_distances(words, text)
    found, s = [], 1
    while s <= len(words) // (LEAST_REPEATS // 2):
        near = np.concatenate([[0], (back <= s).astype(np.int8), [0]])
        edges = np.flatnonzero(np.diff(near))
        begin, end = edges[::2], edges[1::2]
        q = s // 2 + 1
        long = end - begin >= max(LEAST_WORDS, LEAST_REPEATS * q) - q - GRAM + 1
        found += [(max(int(b) - s, 0), int(e) + GRAM - 1) for b, e in zip(begin[long], end[long], strict=True)]
        s *= 2
    merged: list[tuple[int, int]] = []
    for b, e in sorted(found):
        if merged and b < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(e, merged[-1][1]))
        else:
            merged.append((b, e))
    return merged


def suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix in sorted order, and how many words it shares with the one before."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    ranks, step = [rank], 1
    while step < n and rank.max() < n - 1:
        after = np.full(n, -1)
        after[: n - step] = rank[step:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        ranks.append(rank)
        step *= 2
    order = np.argsort(rank, kind="stable")
    a, b, shared = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        # Equal ranks mean 2**level equal words; a suffix that ends sooner has a rank of its own.
        rank = np.append(ranks[level], -1)
        more = (rank[a] == rank[b]).astype(np.int64) << level
        a, b, shared = a + more, b + more, shared + more
    return order, shared


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) of at least two periods."""
    if len(words) < 2:
        return []
    order, shared = suffixes(words)
    home = list(range(len(words)))  # union-find over places in the sorted order
    members = [[p] for p in order.tolist()]
    first: dict[tuple[int, int], int] = {}

    def root(i: int) -> int:
        while home[i] != i:
            home[i] = home[home[i]]
            i = home[i]
        return i

    shared_list = shared.tolist()
    for i in np.argsort(-shared, kind="stable").tolist():
        length = shared_list[i]
        if not length:
            break
        a, b = root(i), root(i + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        home[b] = a
        into, new = members[a], members[b]
        places = [bisect_left(into, p) for p in new]
        for k, (p, at) in enumerate(zip(new, places, strict=True)):
            # Neighbours from the other class, with no position of the own class between.
            if at and p - into[at - 1] <= length and not (k and new[k - 1] > into[at - 1]):
                key = (p - into[at - 1], p + length)
                first[key] = min(first.get(key, p), into[at - 1])
            if at < len(into) and into[at] - p <= length and not (k + 1 < len(new) and new[k + 1] < into[at]):
                key = (into[at] - p, into[at] + length)
                first[key] = min(first.get(key, p), p)
        for p, at in zip(reversed(new), reversed(places), strict=True):
            into.insert(at, p)
        members[b] = []
    return [(start, end - start, period) for (period, end), start in first.items()]


def collapsed(data: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joined texts without the dropped words, words one space apart, and the new text offsets."""
    begin, end = begin[~dropped], end[~dropped]
    data, change = data.copy(), np.zeros(len(data) + 1, np.int8)
    inner = np.ones(len(begin), dtype=bool)  # not the first word left of its text
    inner[np.searchsorted(begin, starts[:-1])[np.diff(np.searchsorted(begin, starts)) > 0]] = False
    data[begin[inner] - 1] = 32
    np.add.at(change, begin - inner, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) > 0
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame) -> DataFrame:
    """Find runs of repeated words in every text, and the text with each run cut to its first period.

    Returns one row for each input row: doc_id; runs, an array of (start,
    length, period) in words, by start, then period; and collapsed, the words
    left, joined by one space. A run is a stretch as long as possible whose
    words repeat with a smallest period, at least LEAST_REPEATS times and
    LEAST_WORDS words in all. Words are the same if all their bytes are.

    A null or empty text, or one without words, has no runs and collapses to
    empty text. Repeated rows are judged each on their own. An empty table
    gives an empty result. Other columns are neither read nor returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            texts: list[str] = []
            for first, data, starts in text_chunks(batch.column("text")):
                begin, end, hashes = word_places(data, starts, np.arange(256, dtype=np.uint8))
                ends = np.searchsorted(begin, starts)
                text = np.repeat(np.arange(len(starts) - 1), np.diff(ends))
                own = mixed(hashes + text.astype(np.uint64))  # words of different texts never match
                dropped = np.zeros(len(begin), dtype=bool)
                for lo, hi in likely_stretches(own, text):
                    for start, length, period in runs(own[lo:hi]):
                        if length >= max(LEAST_WORDS, LEAST_REPEATS * period):
                            dropped[lo + start + period : lo + start + length] = True
                            row = text[lo + start]
                            found[first + row].append((int(lo + start - ends[row]), length, period))
                left, offsets = collapsed(data, starts, begin, end, dropped)
                left = left.tobytes()
                texts += [left[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            rows = [[{"start": a, "length": n, "period": p} for a, n, p in sorted(r, key=lambda x: (x[0], x[2]))] for r in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, RUNS), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
