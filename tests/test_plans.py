"""Physical plans: no nested-loop or Cartesian joins, no Python functions inside expressions,
keep-first reduced on both sides of its shuffle, and filters reaching the Parquet scan."""

from __future__ import annotations

import os

import pytest

from evidence_graph.operators.match import match_edges
from evidence_graph.plans import jobs
from evidence_graph.plans.inputs import stored_graph

BATCH_JOBS = [
    "scan_chem_disease", "feed_inventory", "late_files", "quarantine_feed_rows", "unified_triplets", "etl_funnel",
    "count_by_source", "predicate_source_matrix", "citation_counts", "merged_evidence", "build_nodes", "build_edges",
    "merge_new_edges", "load_status", "dangling_edges", "stale_stored_edges", "id_name_conflicts",
    "split_phenotype_nodes", "node_degree", "top_hub_nodes", "chemical_profile", "top_chemicals_per_disease",
    "conflicting_relations", "cross_source_agreement", "shared_outcome_chemical_pairs", "chemicals_treating",
    "retrieve_evidence", "repeated_questions", "completion_retries",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_nested_loops_or_python(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_keep_first_limits_before_shuffle(spark, data_root):
    plan = plan_of(jobs.unified_triplets(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    nodes, edges = stored_graph(spark, os.path.join(data_root, "sf0.001"))
    plan = match_edges(nodes, edges, predicate="TREATS")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(predicate), EqualTo(predicate,TREATS)" in plan
    scan = plan_of(jobs.load_status(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<source:string>" in scan


def test_merged_evidence_does_not_sort_lines_before_its_shuffle(spark, data_root):
    plan = plan_of(jobs.merged_evidence(spark, os.path.join(data_root, "sf0.001")))
    assert "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == 1
