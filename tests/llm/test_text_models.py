"""Accuracy of the quality and toxicity models on the held-out fifth, and odd inputs."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from evidence_graph.llm import quality_model as Q
from evidence_graph.llm import toxicity as T
from evidence_graph.llm.common import read


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return read(spark, folder, "documents"), read(spark, folder, "labels")


def test_pairs_by_the_identity():
    rng = np.random.default_rng(0)
    x, v, w = rng.random((3, 6)), rng.random((6, 2)), rng.random(6)
    pairs = [sum(r[i] * r[j] * (v[i] @ v[j]) for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(Q.machine(x, {"bias": 0.5, "w": w, "v": v}), 0.5 + x @ w + pairs)


def test_quality_of_unseen_documents(tables):
    docs, labels = tables
    rows = {r.doc_id: r for r in Q.score_quality(docs, labels).collect()}
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
               for d, r in rows.items())
    unseen = [(rows[d].predicted, q) for d, q in labels.select("doc_id", "quality").collect() if d in rows and rows[d].held_out]
    assert np.mean([p == q for p, q in unseen]) > 0.97


def test_toxicity_of_unseen_documents(tables):
    docs, labels = tables
    rows = {r.doc_id: r for r in T.score_toxicity(docs, labels).collect()}
    assert len(rows) == docs.count() and all(0 <= r.severity <= 2 for r in rows.values())
    unseen = [(rows[d].toxic, t) for d, t in labels.select("doc_id", "toxic").collect()
              if d in rows and zlib.crc32(str(d).encode()) % 5 == 0]
    assert np.mean([p for p, t in unseen if t]) > 0.85
    assert np.mean([p for p, t in unseen if not t]) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2), (None, "good text", 3), (5, "x" * 3_000_000, 4)],
                                 "doc_id long, text string, score int")
    for labels in ([], [(1, None, None), (2, 1, 0), (2, 1, 0)], [(1, 0, 1), (2, 1, 0), (None, 1, 1), (5, 1, 1), (9, 0, 0)]):
        known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        assert Q.score_quality(docs, known).filter("score between 0 and 1").count() == 5
        assert T.score_toxicity(docs, known).filter("severity >= 0").count() == 5
        assert Q.score_quality(docs.filter("false"), known).count() == T.score_toxicity(docs.filter("false"), known).count() == 0
    assert Q.score_quality(docs.withColumnRenamed("score", "site"), known, metadata=["site"]).count() == 5
