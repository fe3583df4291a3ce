"""Every job with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import os

import pytest

from evidence_graph.plans import jobs, reference_sql
from evidence_graph.streaming import jobs as streams
from compare import compare, duckdb_connection

ALL = sorted(reference_sql.queries())
CORE = ["unified_triplets", "build_nodes", "build_edges", "quarantine_feed_rows", "retrieve_evidence",
        "top_chemicals_per_disease"]


def check(spark, folder, name):
    sql = reference_sql.queries()[name]
    job = getattr(jobs, name, None) or getattr(streams, name)
    df = job(spark, folder)
    only_spark, only_sql = compare(df, duckdb_connection(folder), sql)
    assert not only_spark and not only_sql, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, {sum(only_sql.values())} only in SQL; "
        f"e.g. {list(only_spark)[:2]} / {list(only_sql)[:2]}")


@pytest.mark.parametrize("name", ALL)
def test_odd_tables(spark, data_root, name):
    check(spark, os.path.join(data_root, "odd"), name)


@pytest.mark.parametrize("name", [n for n in CORE if n in reference_sql.queries()])
def test_smallest_scale(spark, data_root, name):
    check(spark, os.path.join(data_root, "sf0.001"), name)
