"""Laws of the graph jobs: idempotent merges, order independence, components, approximations."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from evidence_graph.operators import analytics as A
from evidence_graph.plans import jobs
from evidence_graph.plans.inputs import loaded_graph, unified
from evidence_graph.sources.feeds import FEEDS


def keyset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_every_edge_endpoint_is_a_node(spark, data_root):
    folder = os.path.join(data_root, "odd")
    nodes, edges = jobs.build_nodes(spark, folder), jobs.build_edges(spark, folder)
    ends = edges.select(F.col("src").alias("k")).union(edges.select(F.col("dst").alias("k")))
    assert ends.join(nodes, ends.k == nodes.ontology_id, "left_anti").count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    base = keyset(unified(spark, folder), ["file_name", "line_no", "head", "predicate", "tail", "source"])
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = keyset(unified(spark, folder), ["file_name", "line_no", "head", "predicate", "tail", "source"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_on_loaded_graph(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    nodes, edges = loaded_graph(spark, folder)
    got = {r["ontology_id"]: r["component"] for r in jobs.graph_components(spark, folder).collect()}
    expected = union_find([r[0] for r in nodes.select("ontology_id").collect()],
                          [(r[0], r[1]) for r in edges.select("src", "dst").collect()])
    assert got == expected


def test_approx_distinct_citations_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ids = unified(spark, folder).select("source", F.explode("pubmed_ids").alias("pmid"))
    exact = {r["source"]: r["n"] for r in ids.rollup("source").agg(F.countDistinct("pmid").alias("n")).collect()}
    approx = {r["source"]: r["citations"] for r in jobs.approx_distinct_citations(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_degree_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    degrees = {}
    for r in jobs.node_degree(spark, folder).collect():
        degrees.setdefault(r["node_type"], []).append(r["out_degree"] + r["in_degree"])
    got = {r["node_type"]: r for r in jobs.approx_degree_quantiles(spark, folder).collect()}
    assert set(got) == set(degrees)
    for t, ds in degrees.items():
        ds.sort()
        n = len(ds)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            d = got[t][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if x == d]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_top_chemicals_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = jobs.scan_chem_disease(spark, folder)
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.select(F.coalesce("chemicalid", "chemicalname").alias("k"))
             .filter("k is not null").groupBy("k").count().collect()}
    got = {r["chemical_key"]: r["lines"] for r in jobs.approx_top_chemicals(spark, folder).collect()}
    assert {k for k, c in exact.items() if c > 0.01 * n} <= set(got)
    for k, est in got.items():
        assert exact[k] > 0.005 * n and abs(est - exact[k]) <= 0.001 * n


def test_shared_pairs_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    nodes, edges = loaded_graph(spark, folder)
    diseases = {r[0] for r in nodes.filter("node_type = 'Disease'").select("ontology_id").collect()}
    reach = {}
    for src, dst in edges.select("src", "dst").collect():
        if dst in diseases:
            reach.setdefault(src, set()).add(dst)
    keys = sorted(reach)
    expected = {(a, b): len(reach[a] & reach[b]) for i, a in enumerate(keys) for b in keys[i + 1:]
                if len(reach[a] & reach[b]) >= 3}
    # In one block, and in several that meet each other.
    for block in (512, len(keys) // 4):
        rows = A.shared_outcome_chemical_pairs(nodes, edges, block=block).collect()
        assert len(rows) == len(expected) and {(r[0], r[1]): r[2] for r in rows} == expected


def test_chemicals_are_copied_a_bounded_number_of_times(spark):
    # Made-up graph: 60 chemicals, each linked to every disease whose number its own divides.
    nodes = spark.createDataFrame([(f"D{d}", f"disease {d}", "Disease") for d in range(60)], "ontology_id string, name string, node_type string")
    reach = {f"C{c}": {f"D{d}" for d in range(0, 60, c)} for c in range(1, 61)}
    edges = spark.createDataFrame([(c, d) for c, ds in reach.items() for d in ds], "src string, dst string")
    pairs = A.shared_outcome_chemical_pairs(nodes, edges, block=1)
    # 24 blocks at most, so 300 meetings of two blocks, however small a block should be.
    assert pairs.rdd.getNumPartitions() <= 300
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == {
        (a, b): len(reach[a] & reach[b]) for a in reach for b in reach if a < b and len(reach[a] & reach[b]) >= 3}
