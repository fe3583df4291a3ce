"""Signatures against true similarity, and groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random

import numpy as np

from evidence_graph.llm import near_duplicates as N
from evidence_graph.llm.common import read
from evidence_graph.llm.shingles import PIECE, PUNCTUATION, shingles, text_words, word_hashes


def shingle_set(text, width):
    w = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else ({tuple(w)} if w else set())


def groups(sets, percent):
    """Least id reachable from each id, over all pairs."""
    ids, least = sorted(sets), {}
    holders = {}
    for d in ids:
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    parent = {d: d for d in ids}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for d in ids:
        common = {}
        for s in sets[d]:
            for o in holders[s]:
                if o < d:
                    common[o] = common.get(o, 0) + 1
        for o, n in common.items():
            if 100 * n >= percent * (len(sets[d]) + len(sets[o]) - n):
                a, b = sorted((root(o), root(d)))
                parent[b] = a
    return {d: root(d) for d in ids}


def edited(words, rate, rng):
    return " ".join(f"new{rng.random()}" if rng.random() < rate else w for w in words)


def test_word_hashes():
    long = b"x" * (PIECE + 5)
    a, starts = word_hashes(b" one two\tone " + b"pad " * PIECE + b"one" + b" " + long)
    assert a[0] == a[2] == a[-3 if len(long) > PIECE else -2] != a[1] and list(starts[:3]) == [1, 5, 9]
    words, bounds = text_words(["Ab c", None, "", "ab"])
    assert list(bounds) == [0, 2, 2, 2, 3] and words[0] == words[2]
    assert len(text_words(["it's, don't"], PUNCTUATION)[0]) == 4
    h, b = shingles(*text_words(["a b c d", "a b", "b", "", "a b c"]), 3)
    assert list(np.diff(b)) == [2, 1, 1, 0, 1] and h[0] == h[4] and len(set(h)) == 4


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for n in (20, 200, 3000):
        for _ in range(40):
            x = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
            a, b = x[:n + n // 2], x[n // 2:]
            s = N.super_min_hash(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            errors.append((s[0] == s[1]).mean() - n / (2 * n))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) <= 0.05


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    base = [f"w{rng.randrange(10**6)}" for _ in range(160)]
    texts += [edited(base, rng.random() * 0.12, rng) for _ in range(700)]
    for g in range(60):
        own = [f"g{g}x{i}" for i in range(rng.randrange(1, 90))]
        texts += [edited(own, rate, rng) for rate in (0, 0, 0.01, 0.03, 0.1)]
    texts += [None, "", " \n", "one", "ONE", "one two", None]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(3 * i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n string")
    for width, percent in ((3, 85), (5, 80)):
        sets = {d: shingle_set(t, width) for d, t, _ in docs.collect()}
        expected = groups(sets, percent)
        rows = N.near_duplicates(docs, width, percent).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    assert N.one_of_each(docs).columns == docs.columns
    assert N.one_of_each(docs).count() == len(set(expected.values()))


def test_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = dict(read(spark, folder, "documents").select("doc_id", "text").collect())
    expected = groups({d: shingle_set(t, 3) for d, t in texts.items()}, 85)
    got = {r.doc_id: r.component_id for r in N.duplicate_groups(spark, folder).collect()}
    assert got == expected


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (4, None)], schema)
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in N.near_duplicates(docs).collect())
    assert rows == [(0, None, False), (1, 1, True), (1, 1, True), (2, 1, False), (4, 4, True)]
    assert sorted(r.doc_id or 0 for r in N.one_of_each(docs).collect()) == [0, 1, 1, 4]
    assert N.near_duplicates(spark.createDataFrame([], schema)).count() == 0
