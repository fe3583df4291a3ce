"""Streaming jobs end where their batch forms end, whatever the arrival order, and restart cleanly."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from conftest import chem_disease_rows, write_tables
from evidence_graph.functions.evidence import node_key
from evidence_graph.operators import graph as G
from evidence_graph.operators.dedup import keep_first
from evidence_graph.operators.triplets import TRIPLET_COLUMNS, candidates
from evidence_graph.operators.unify import union_feeds
from evidence_graph.plans import jobs
from evidence_graph.plans.inputs import annotated_feeds
from evidence_graph.streaming import jobs as streams
from compare import normalise


def bag(df, cols=None):
    return Counter(normalise(tuple(r)) for r in df.select(*(cols or df.columns)).collect())


def test_landing_counts_match_batch_and_restart(spark, data_root, workdir):
    folder = os.path.join(data_root, "odd")
    first = bag(streams.stream_landing_counts(spark, folder, workdir))
    inventory = jobs.feed_inventory(spark, folder)
    assert sum(c * n for (_, _, c), n in first.items()) == inventory.agg(F.sum("lines")).first()[0]
    # Running again from the saved progress changes nothing.
    assert bag(streams.stream_landing_counts(spark, folder, workdir)) == first


def test_unified_stream_matches_batch(spark, data_root, workdir):
    folder = os.path.join(data_root, "odd")
    expected = bag(jobs.unified_triplets(spark, folder), TRIPLET_COLUMNS)
    assert bag(streams.stream_unified_triplets(spark, folder, workdir), TRIPLET_COLUMNS) == expected
    assert bag(streams.stream_unified_triplets(spark, folder, workdir), TRIPLET_COLUMNS) == expected


def test_late_file_of_older_release_replaces_winner(spark, workdir):
    # Two made-up files: the newer release lands first, the older one lands later.
    newer = chem_disease_rows([("Lead", "C1", "Alopecia", "MESH:D1", None, "2")],
                              file_name="ctd_chemicals_diseases/release=2026-05/part-0.csv.gz")
    older = chem_disease_rows([("Lead", "C1", "Alopecia", "MESH:D1", None, "1")],
                              file_name="ctd_chemicals_diseases/release=2026-04/part-0.csv.gz")
    folder = os.path.join(workdir, "in")
    write_tables(spark, folder, chem=newer, exposure=[], pheno=[])
    path = os.path.join(folder, "chem_disease_rows.parquet")
    spark.createDataFrame(older, spark.read.parquet(path).schema).coalesce(1).write.mode("append").parquet(path)
    got = streams.stream_unified_triplets(spark, folder, os.path.join(workdir, "s")).collect()
    assert [(r["file_name"], r["pubmed_ids"]) for r in got] == [
        ("ctd_chemicals_diseases/release=2026-04/part-0.csv.gz", ["1"])]


def test_graph_merge_stream(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.001")
    got = bag(streams.stream_graph_merge(spark, folder, workdir), G.EDGE_KEY + ["pubmed_ids"])
    stored = spark.read.parquet(os.path.join(folder, "graph_edges.parquet"))
    cands = union_feeds(candidates(a) for a in annotated_feeds(spark, folder).values())
    rows = cands.select(
        node_key("head_id", "head").alias("src"), node_key("tail_id", "tail").alias("dst"),
        "predicate", "source", "pubmed_ids", "ingested_at", "source_rank", "file_name", "line_no")
    first = keep_first(rows, G.EDGE_KEY, ["ingested_at", "source_rank", "file_name", "line_no"])
    expected = stored.select(*G.EDGE_COLUMNS).unionByName(G.new_edges(first.select(*G.EDGE_COLUMNS), stored))
    assert got == bag(expected, G.EDGE_KEY + ["pubmed_ids"])
    # A restart from saved progress adds nothing.
    assert bag(streams.stream_graph_merge(spark, folder, workdir), G.EDGE_KEY + ["pubmed_ids"]) == got


def test_answer_stream_matches_batch(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.001")
    cols = ["question_id", "question", "query", "results"]
    batch = bag(jobs.answer_questions(spark, folder, store_dir=os.path.join(workdir, "b")), cols)
    stream = bag(streams.stream_answer_questions(spark, folder, work_dir=os.path.join(workdir, "s")), cols)
    assert stream == batch


def test_question_waits_for_its_completion(spark, workdir):
    # Made-up questions and completions; the second question's completion arrives a run later.
    now, folder, work = dt.datetime(2026, 1, 1), os.path.join(workdir, "in"), os.path.join(workdir, "work")
    write_tables(spark, folder, chem=chem_disease_rows([("Lead", "C1", "Alopecia", "D1", None, "1")]), exposure=[], pheno=[],
                 questions=[(1, now, "first"), (2, now, "second")], completions=[(1, 1, now, "m", '{"head_contains": "lead"}')])
    run = lambda: {r.question_id: (len(r.results), r.answer is not None) for r in streams.stream_answer_questions(spark, folder, work_dir=work).collect()}
    assert run() == {1: (1, True), 2: (0, False)}
    path = os.path.join(folder, "completions.parquet")
    late = spark.createDataFrame([(2, 1, now, "m", '{"tail_contains": "alopecia"}')], spark.read.parquet(path).schema)
    late.coalesce(1).write.mode("append").parquet(path)
    assert run() == {1: (1, True), 2: (1, True)}


def _append_chem(spark, folder, rows):
    path = os.path.join(folder, "chem_disease_rows.parquet")
    spark.createDataFrame(rows, spark.read.parquet(path).schema).coalesce(1).write.mode("append").parquet(path)


def test_many_small_files_are_one_batch(spark, workdir):
    # Made-up lines: four files of one line each.
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "work")
    lines = [chem_disease_rows([("Lead", "C1", f"Disease {i}", f"D{i}", None, "1")], start=i) for i in range(4)]
    write_tables(spark, folder, chem=lines[0], exposure=[], pheno=[])
    for rows in lines[1:]:
        _append_chem(spark, folder, rows)
    assert [r["lines"] for r in streams.stream_landing_counts(spark, folder, work).collect()] == [4]
    assert os.listdir(os.path.join(work, "checkpoint", "commits")).count("1") == 0


def test_winners_of_several_batches_are_unified(spark, workdir, monkeypatch):
    # Made-up lines; with so small a batch size each file is a batch of its own.
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    folder, work = os.path.join(workdir, "in"), os.path.join(workdir, "work")
    write_tables(spark, folder, chem=chem_disease_rows([("LEAD", "C1", "Alopecia", "D1", None, "2")], start=2), exposure=[], pheno=[])
    _append_chem(spark, folder, chem_disease_rows([("Lead", "C1", "alopecia", "D1", None, "1")], start=1))
    assert [(r["head"], r["line_no"]) for r in streams.stream_unified_triplets(spark, folder, work).collect()] == [("Lead", 1)]
    # Each batch wrote its own winners and kept no state.
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))


def test_first_arrival_counts_whatever_the_order_of_files(spark, workdir, monkeypatch):
    # Made-up lines of one relation; the file read last holds the line that landed first.
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    folder = os.path.join(workdir, "in")
    early, late = chem_disease_rows([("Lead", "C1", "Alopecia", "D1", None, "1"), ("Lead", "C1", "Alopecia", "D1", None, "2")])
    write_tables(spark, folder, chem=[late], exposure=[], pheno=[])
    _append_chem(spark, folder, [early])
    got = streams.stream_graph_merge(spark, folder, os.path.join(workdir, "s")).collect()
    assert [(r["src"], r["dst"], r["pubmed_ids"]) for r in got] == [("C1", "D1", ["1"])]
