"""Hand-written cases: absent and broken feeds, field splitting, strict patterns, a stored graph."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import pheno_lines, write_tables

from evidence_graph.operators import qa as Q
from evidence_graph.plans import jobs
from evidence_graph.sources import feeds as S
from evidence_graph.sources.feeds import distinct_lines


def test_no_feeds_give_empty_results(spark, workdir):
    folder = write_tables(spark, workdir)
    for job in (jobs.unify_and_export, jobs.quarantine_feed_rows, jobs.feed_inventory, jobs.late_files, jobs.merged_evidence):
        assert job(spark, folder).count() == 0
    assert [tuple(r)[1:] for r in jobs.etl_funnel(spark, folder).collect()] == [(0,) * 6] * 3


def test_unreadable_feed_is_an_error(spark, workdir):
    write_tables(spark, workdir)
    os.makedirs(os.path.join(workdir, "exposure_rows.parquet"))
    with pytest.raises(Exception):
        jobs.unified_triplets(spark, workdir).count()


def test_fields_split_outside_quotes(spark):
    lines = ['b, "c,d",e', '"a" ,b', '"x ""y"", z",,"",\'q', ',"open, to the end']
    rows = spark.createDataFrame(pheno_lines(lines), "file_name string, line_no long, ingested_at timestamp, line string")
    got = [tuple(r)[3:7] for r in S.parse_csv_lines(rows, S.PHENO_TERM_COLUMNS).orderBy("line_no").collect()]
    assert got == [("b", ' "c,d"', "e", None), ('"a" ', "b", None, None), ('x "y", z', "", "", "'q"), ("", '"open, to the end', None, None)]


def test_patterns_are_one_json_object(spark):
    bodies = ['{"head_contains":"a"}', '{"head_contains":"a"} {"tail_contains":"b"}', '{"head_contains":"a"} ,}', '{"a":1},{"head_contains":"a"}',
              '{"head_contains":"a","max_rows":100000000000000000000}', '{"head_contains":"a","max_rows":3000000000}', '{"head_contains":"a","max_rows":2.5}']
    df = spark.createDataFrame([(i, 1, dt.datetime(2026, 1, 1), "m", b) for i, b in enumerate(bodies)],
                               "question_id long, attempt int, created_at timestamp, model string, completion string")
    got = [(r.valid, r.max_rows) for r in Q.extract_patterns(df).orderBy("question_id").collect()]
    top = 2**31 - 1
    assert got == [(True, 10), (False, None), (False, None), (False, None), (True, top), (True, top), (True, 10)]


def test_any_stored_predicate_is_found(spark):
    nodes = spark.createDataFrame([("a", "A", "Chemical"), ("b", "B", "Disease")], "ontology_id string, name string, node_type string")
    edges = spark.createDataFrame([("a", "b", "PREVENTS", "own", ["1"])], "src string, dst string, predicate string, source string, pubmed_ids array<string>")
    pattern = spark.createDataFrame([(1, None, None, "PREVENTS", 10, True)],
                                    "question_id long, head_contains string, tail_contains string, predicate string, max_rows int, valid boolean")
    assert Q.retrieve_evidence(pattern, nodes, edges).head().n_matches == 1


def test_stored_graph_is_queried_without_feeds(spark, golden_dir, workdir):
    store = os.path.join(workdir, "graph")
    jobs.load_graph(spark, golden_dir, store)
    expected = jobs.chemicals_treating(spark, golden_dir).collect()
    only_graph = write_tables(spark, os.path.join(workdir, "tables"))
    found = jobs.chemicals_treating(spark, only_graph, store_dir=store)
    assert found.collect() == expected != []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(predicate,TREATS)" in plan and "chem_disease_rows" not in plan
    assert jobs.outcomes_of_chemical(spark, only_graph, store_dir=store).count() > 0


def test_copies_are_dropped_and_other_lines_kept(spark):
    # Made-up lines: the first block of line numbers holds a copy, the second one does not.
    numbers = [1, 2, 2, 3, 40_000, 40_001]
    rows = spark.createDataFrame([("f", n, f"v{n}") for n in numbers], "file_name string, line_no bigint, value string")
    assert sorted(tuple(r) for r in distinct_lines(rows).collect()) == [("f", n, f"v{n}") for n in sorted(set(numbers))]
