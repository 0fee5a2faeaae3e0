"""Set similarity join against a brute-force comparison. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from churnwise.llm.set_join import similar_sets


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    home = list(range(len(rows)))

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                home[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        i = draw.randrange(len(words))
        words[i : i + draw.randrange(2)] = [f"new{draw.randrange(10**6)}"]
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (1, 80), (2, 50)])
def test_join_equals_brute_force(spark, size, percent):
    draw = random.Random(size)
    passage = [f"law{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two", "word " * 30000, "x " * 3]
    for length in (5, 8, 9, 12, 20, 25, 40, 100, 400):
        base = [f"w{draw.randrange(10**6)}" for _ in range(length)]
        texts += [edited(draw, base, draw.randrange(1 + length // 12)) for _ in range(20)]
        texts += [edited(draw, base, 1) for _ in range(8)]
        texts += [" ".join(passage + [f"own{draw.randrange(10**6)}" for _ in range(length // 2)]) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[40]), (41, texts[41])]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id bigint, text string, key int, root int").repartition(4)
    got = sorted(tuple(r) for r in similar_sets(docs, size, percent).collect())
    assert got == brute_force(rows, size, percent)


def test_no_documents(spark):
    assert similar_sets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
