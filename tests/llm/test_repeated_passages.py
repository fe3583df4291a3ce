"""Repeated passages: windows against their definition, and planted passages of every kind."""

from __future__ import annotations

import os
import random

import numpy as np

from evidence_graph.llm import repeated_passages as R
from evidence_graph.llm.common import read


def words(rng, n):
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def test_windows_cover_every_passage_once():
    rng = np.random.default_rng(2)
    ranks = rng.integers(0, 2**60, 300, dtype=np.uint64)
    bounds = np.array([0, 180, 180, 190, 300])
    got = set(R.compact_windows(ranks, bounds, 20).tolist())
    expected = set()
    for a, b in zip(bounds[:-1], bounds[1:]):
        expected |= {i + int(np.argmin(ranks[i:i + 20])) for i in range(a, b - 19)}
        expected |= {a + int(np.argmin(ranks[a:b]))} if b - a >= 20 else set()
    assert expected <= got and len(got) < 300 / 4


def test_common_run():
    a = np.arange(100, dtype=np.uint64)
    b = np.concatenate([np.arange(500, 530), np.arange(20, 90), np.arange(600, 620)]).astype(np.uint64)
    assert R.common_run(a, b, 46, 0.8) == (20, 90, 30, 100, 1.0)
    assert R.common_run(a, b, 80, 0.8) is None
    b[50] = 999
    assert R.common_run(a, b, 46, 0.8)[:4] == (20, 90, 30, 100)


def test_planted_passages(spark):
    rng = random.Random(4)
    exact, near, short, whole = words(rng, 60), words(rng, 120), words(rng, 40), words(rng, 90)
    texts = {}
    for i in range(40):
        texts[i] = words(rng, rng.randrange(0, 400)) + exact + words(rng, rng.randrange(0, 400))
    for i in range(40, 60):
        own = list(near)
        own[rng.randrange(10, 110)] = "changed"
        texts[i] = words(rng, 200) + own + words(rng, 50)
    for i in range(60, 80):
        texts[i] = words(rng, 200) + short + words(rng, 200)
    for i in range(80, 90):
        texts[i] = whole
    for i in range(90, 130):
        texts[i] = words(rng, 300)
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(200, None, "x"), (201, "", "x"), (None, " ".join(exact), "x"), (80, " ".join(whole), "x")]
    found = R.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, key string")).collect()
    of = {}
    for r in found:
        of.setdefault(r.doc_id, set()).add(r.of_doc_id)
        assert r.doc_id > r.of_doc_id and r.similarity >= 0.8 and r.end_word - r.start_word >= 50
        if r.doc_id < 40:
            assert texts[r.doc_id][r.start_word:r.end_word] == exact == texts[r.of_doc_id][r.of_start_word:r.of_end_word]
    assert set(of) == set(range(1, 40)) | set(range(41, 60)) | set(range(81, 90))
    assert all(0 in of[i] for i in range(1, 40)) and all(80 in of[i] for i in range(81, 90))


def test_documents_have_their_benchmark_passages(spark, data_root):
    docs = read(spark, os.path.join(data_root, "sf0.01"), "documents")
    found = R.repeated_passages(docs).collect()
    texts = {d: (t or "").encode().lower().split() for d, t in docs.select("doc_id", "text").collect()}
    runs = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 59):
            runs.setdefault(tuple(texts[d][i:i + 60]), []).append(d)
    holders = {d for ids in runs.values() if len(set(ids)) > 1 for d in ids}
    named = {r.doc_id for r in found} | {r.of_doc_id for r in found}
    assert holders and len(holders - named) <= 0.01 * len(holders)
    assert R.repeated_passages(docs.filter("false")).count() == 0


def test_spread_keys_and_shuffled_intervals_change_nothing(spark, monkeypatch):
    rng = random.Random(6)
    shared = [words(rng, 70) for _ in range(5)]
    rows = [(i, " ".join(words(rng, rng.randrange(60)) + shared[i % 5] + shared[i % 3] + words(rng, rng.randrange(60)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    usual = sorted(map(tuple, R.repeated_passages(docs).collect()))
    assert {r[0] for r in usual} >= set(range(5, 120))
    monkeypatch.setattr(R, "SAMPLE", 1.0)
    monkeypatch.setattr(R, "FREQUENT", 10)
    monkeypatch.setattr(R, "BROADCAST_INTERVALS", 0)
    assert sorted(map(tuple, R.repeated_passages(docs).collect())) == usual


def spans(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return R.repeated_passages(docs).collect()


def test_inserted_and_deleted_words(spark):
    rng = random.Random(8)
    texts = []
    for i in range(300):
        passage = words(rng, 51 + i % 10)
        at = len(passage) // 2
        edited = passage[:at] + (["inserted"] + passage[at:] if i % 2 else passage[at + 1:])
        texts += [words(rng, 60) + passage + words(rng, 60), words(rng, 70) + edited + words(rng, 50)]
    found = {(r.doc_id, r.of_doc_id) for r in spans(spark, texts)}
    assert found <= {(i + 1, i) for i in range(0, 600, 2)} and len(found) >= 297


def test_every_copy_in_a_document(spark):
    rng = random.Random(9)
    passage = words(rng, 60)
    found = spans(spark, [words(rng, 30) + passage, passage + words(rng, 300) + passage + words(rng, 200) + passage])
    assert {(r.doc_id, r.start_word, r.end_word, r.of_start_word) for r in found} == {(1, s, s + 60, 30) for s in (0, 360, 620)}


def test_passages_that_earlier_documents_quote_in_part(spark):
    rng = random.Random(10)
    texts = []
    for _ in range(60):
        p = words(rng, 60)
        texts += [words(rng, 80) + part + words(rng, 80) for part in (p[:45], p[15:], p, p)]
    found = {(r.doc_id, r.of_doc_id, r.end_word - r.start_word) for r in spans(spark, texts)}
    assert found == {(i + 3, i + 2, 60) for i in range(0, 240, 4)}


def test_two_passages_at_equal_offsets(spark):
    rng = random.Random(11)
    one, two = words(rng, 60), words(rng, 70)
    found = spans(spark, [one + words(rng, 90) + two, one + words(rng, 90) + two])
    assert {(r.start_word, r.end_word) for r in found} == {(0, 60), (150, 220)}


def test_texts_that_share_only_a_phrase_are_not_compared(spark, monkeypatch):
    rng = random.Random(12)
    phrase, passage = words(rng, 9), words(rng, 60)
    texts = [words(rng, 100) + phrase + words(rng, 100) for _ in range(200)] + [words(rng, 50) + passage + words(rng, 50) for _ in range(5)]
    compared, links = R._compared, []
    monkeypatch.setattr(R, "_compared", lambda docs, found, *a: links.append({(r.doc_id, r.of_doc_id) for r in found.collect()}) or compared(docs, found, *a))
    found = {(r.doc_id, r.of_doc_id) for r in spans(spark, texts)}
    assert found >= {(i, 200) for i in range(201, 205)} and all(of >= 200 for _, of in found)
    assert links[0] >= {(i, 200) for i in range(201, 205)} and len(links[0]) < 20
