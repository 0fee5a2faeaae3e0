"""Hashes of the words of many texts at once, straight from Arrow's byte buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
A to Z count as a to z. Words get 64-bit polynomial hashes, which follow from
running sums over all bytes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GAP = np.zeros(256, dtype=bool)
GAP[[9, 10, 11, 12, 13, 32]] = True


class Texts(NamedTuple):
    """Some neighbouring rows' texts: bytes joined without separators."""

    first: int  # row number of the first text
    data: np.ndarray  # uint8
    starts: np.ndarray  # len(texts) + 1 byte offsets


class Words(NamedTuple):
    """Word hashes of some neighbouring rows."""

    first: int  # row number of the first text
    hashes: np.ndarray  # uint64, one for each word
    starts: np.ndarray  # len(texts) + 1 offsets into hashes


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``chunk_bytes``; null is empty.

    A text longer than that comes alone, so memory is bounded by the longest text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, side="right")) - 1)
        yield Texts(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, factor in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


class Places(NamedTuple):
    """Where words lie in some neighbouring rows' texts, and their hashes."""

    begin: np.ndarray  # byte offsets into the joined texts
    end: np.ndarray
    hashes: np.ndarray  # uint64


def word_places(data: np.ndarray, starts: np.ndarray, letters: np.ndarray = LOWER) -> Places:
    """Find and hash all words of joined texts; ``letters`` says which byte each byte counts as."""
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[:-1] = GAP[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True  # a text's first byte begins a word even if the text before ends in one
    begins = ~gap[:-1]
    begins[1:] &= gap[:-2] | edge[1:-1]
    ends = ~gap[:-1] & (gap[1:] | edge[1:])
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((letters[data].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return Places(begin, end, mixed((sums[end] - sums[begin]) * down[begin]))


def word_chunks(column: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[Words]:
    """Word hashes of a string column, a chunk of rows at a time."""
    for first, data, starts in text_chunks(column, chunk_bytes):
        begin, _, hashes = word_places(data, starts)
        yield Words(first, hashes, np.searchsorted(begin, starts))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text (0, 1, ...) of each.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(words.starts)
    n = len(words.hashes)
    text = np.repeat(np.arange(len(counts)), counts)
    left = words.starts[1:][text] - np.arange(n)  # words from here to the text's end
    found = np.zeros(n, dtype=np.uint64)
    for step in range(size):
        there = left > step
        add = np.zeros(n, dtype=np.uint64)
        add[: n - step] = words.hashes[step:]
        found = np.where(there, mixed(found + np.uint64(step + 1)) + add, found)
    keep = (left >= size) | ((np.arange(n) == words.starts[:-1][text]) & (left < size))
    return mixed(found[keep]), text[keep]
