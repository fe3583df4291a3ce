"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from evidence_graph.llm import spelling as K


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, least_length, ratio=10):
    counts = Counter(w for t in texts for w in re.findall(K.LETTERS, re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= least_length}
    near = {w: sorted((v for v in words if one_edit(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed, letters, least", [(0, "ab", 1), (1, "abß", 4), (2, "aÀö", 7)])
def test_all_pairs(spark, seed, letters, least):
    rng = np.random.default_rng(seed)
    drawn = ["".join(rng.choice(list(letters), rng.integers(1, 12))) for _ in range(700)]
    texts = [None, "", "1 2 - 3"] + [" ".join([w] * int(rng.choice([1, 2, 3, 30, 400], p=[.1, .4, .3, .15, .05]))) for w in drawn]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert rows(K.spelling_variants(docs, least)) == variants(texts, least)


def test_split_groups_give_the_same(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abc"), rng.integers(5, 8))) for _ in range(900)} | {"a" * 3000, "a" * 2999, "b" + "a" * 2999}
    counted = spark.createDataFrame([(w, len(w) * 7 % 11 + 1) for w in sorted(words)], "word string, n long")
    whole = rows(K.near_words(counted))
    assert whole == rows(K.near_words(counted, group=10, characters=2000))
    assert {w: n for w, n, *_ in whole} == {w: n for w in words if (n := sum(one_edit(w, v) for v in words))}


def test_empty(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert K.spelling_variants(docs).count() == 0 == K.spelling_variants(docs.filter("false")).count()
