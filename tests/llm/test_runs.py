"""Repeated phrases against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from churnwise.llm.runs import find_runs, likely_stretches, runs


def brute_force(words):
    """All maximal runs of at least four smallest periods and six words."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and not any((s <= i and i + length <= s + m and p < q and q % p == 0) for s, m, p in found):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 20])
def test_runs_equal_brute_force(letters):
    draw = random.Random(letters)
    for _ in range(60):
        words = [draw.randrange(letters) for _ in range(draw.randrange(1, 60))]
        part = words[: draw.randrange(1, 9)]
        words += part * draw.randrange(1, 9) + words[:5]
        ids = np.array(words, np.uint64) + np.uint64(7)
        got = [r for r in runs(ids) if r[1] >= max(6, 4 * r[2])]
        assert sorted(got, key=lambda r: (r[0], r[2])) == brute_force(words)
        stretches = likely_stretches(ids, np.zeros(len(ids), np.int64))
        assert all(any(a <= s and s + m <= b for a, b in stretches) for s, m, _ in brute_force(words))


def test_texts(spark):
    draw = random.Random(1)
    lines = ["la la la la la la", "Buy now! " * 5 + "Thanks", "a b\tc  a b c\na b c a b c a", None, "", " \n ", "A a A a A a A a", "ä ö " * 4 + "ende", "x " * 5, "one two"]
    lines += [" ".join(draw.choice("abc") for _ in range(draw.randrange(200))) for _ in range(200)]
    lines += ["left right " * 20000, " ".join(map(str, range(50000)))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(lines * 2)], "doc_id bigint, text string, runs int")
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(got) == 2 * len(lines)
    for i, text in enumerate(lines * 2):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = brute_force(words) if len(words) < 1000 else [(0, 40000, 2)] if "left" in words else []
        assert [tuple(r) for r in got[i].runs] == want
        dropped = {k for s, m, q in want for k in range(s + q, s + m)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert find_runs(docs.where("doc_id < 0")).count() == 0
