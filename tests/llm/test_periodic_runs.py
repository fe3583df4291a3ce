"""Runs of repeated words against a search that tries every period at every place."""

from __future__ import annotations

import numpy as np
import pytest

from evidence_graph.llm import periodic_runs as K


def all_runs(words, least, times):
    """Longest stretches with each period, those of the smallest period only."""
    n, found = len(words), {}
    for period in range(1, n // times + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, times * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_every_run_is_found(seed):
    rng = np.random.default_rng(seed)
    words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 120))
    for _ in range(rng.integers(0, 4)):
        part = words[:rng.integers(1, 20)]
        words = np.concatenate([words, np.tile(part, rng.integers(2, 6)), words[:7]])
    for least in (2, 9):
        assert list(zip(*map(np.ndarray.tolist, K.find_runs(words, least)))) == all_runs(words.tolist(), least, 3)


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents(spark):
    # Made-up texts: none, odd white space, runs beside and inside each other, equal neighbours, and a long one.
    texts = [None, "", " \t\n", "a", "no\x0brepeats\r here  at all", "ha " * 40, "ha " * 40, "x y z " * 9 + "x w " + "b b b b c " * 8,
             "é è ê ë " * 20, " ".join(f"w{i % 997}" for i in range(4000)), "one two three " * 20000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, "a b " * 30, 0)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in K.repeated_words(docs.repartition(3)).collect()}
    assert len(got) == len(texts) + 1 and got[None].text == "a b"
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = [tuple(r) for r in got[i].runs]
        assert runs == (all_runs(words, 24, 3) if len(words) < 5000 else [(0, 60000, 3)])
        assert got[i].text == collapsed(words, runs)
    assert K.repeated_words(docs.filter("false")).count() == 0
