"""Benchmark search against a comparison of every document with every item."""

from __future__ import annotations

import os
import re

from evidence_graph.llm import decontamination as D
from evidence_graph.llm.common import read


def shingle_set(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_finds_every_contained_item(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {d: shingle_set(t) for d, t in read(spark, folder, "documents").select("doc_id", "text").collect()}
    items = {i: shingle_set(t) for i, t in read(spark, folder, "benchmark").select("item_id", "text").collect()}
    expected = {(d, i): len(s & q) / len(q) for d, s in docs.items() for i, q in items.items() if q and len(s & q) >= 0.8 * len(q)}
    got = {(r.doc_id, r.item_id): r.containment for r in D.benchmark_leaks(spark, folder).collect()}
    assert expected and got == expected


def test_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(40))
    near = item.replace("w20 ", "other ")
    docs = spark.createDataFrame(
        [(1, "start " * 3000 + item.upper() + " end" * 3000, "x"), (2, near, "x"), (3, None, None), (4, "", "x"),
         (5, "Two words", "x"), (1, "repeated id", "y"), (6, item[:60], "x")], "doc_id long, text string, h string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two, words!"), (5, item), (5, item)], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in D.find_leaks(docs, bench).collect())
    assert found == [(1, 1), (1, 5), (2, 1), (2, 5), (5, 4)]
    clean = D.without_leaks(docs, bench)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 6}
    assert D.find_leaks(docs, bench.filter("false")).count() == 0
    assert D.find_leaks(docs.filter("false"), bench).count() == 0
