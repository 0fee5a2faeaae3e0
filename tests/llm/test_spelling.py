"""Spelling variants against a brute-force comparison. All words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from churnwise.llm.spelling import document_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (counts[w], len(near[w]), form[w], counts.get(form[w]), root(w)) for w in counts}


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklm"])
def test_variants_equal_brute_force(spark, letters):
    draw = random.Random(len(letters))
    words = {"".join(draw.choice(letters) for _ in range(draw.randrange(6, 10))) for _ in range(250)}
    for w in list(words)[:150]:
        i = draw.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + draw.choice(letters) + w[i:], w[:i] + draw.choice(letters) + w[i + 1 :]}
    words |= {"z" * 5000, "z" * 5001, "z" * 2500 + "y" + "z" * 2500}
    counts = {w: 5 ** draw.randrange(1, 8) for w in words if len(w) >= 6}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5)).collect()
    assert len(got) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == brute_force(counts)


def test_words_of_documents(spark):
    texts = ["Straße STRASSE, Élan-vital", "Zürich " * 6 + "zürich ZÜRICH", None, "", "12 34", "letter1letter letter " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [(r.doc_id, r.word) for r in document_words(docs).collect()]
    assert found[:4] == [(0, "straße"), (0, "strasse"), (0, "Élan"), (0, "vital")] and {i for i, _ in found} == {0, 1, 5}
    assert {tuple(r) for r in word_counts(document_words(docs)).collect()} == {("zürich", 7), ("letter", 6)}
    assert spelling_variants(word_counts(document_words(docs.where("doc_id < 0")))).count() == 0
