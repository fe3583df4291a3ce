"""Hand-made feed rows with known outcomes for every cleaning, unification and graph rule."""

from __future__ import annotations

import os

import pytest

from conftest import write_tables
from evidence_graph.plans import jobs


def lines_of(df):
    return sorted(r["line_no"] for r in df.select("line_no").collect())


def test_chem_disease_triplets(spark, golden_dir):
    t = jobs.chem_disease_triplets(spark, golden_dir)
    assert lines_of(t) == [1, 2, 4, 5, 6]
    rows = {r["line_no"]: r for r in t.collect()}
    assert rows[1]["predicate"] == "MARKER_MECHANISM"
    assert rows[2]["predicate"] == "ASSOCIATED_WITH"
    assert rows[5]["head"] == "Metformin" and rows[5]["predicate"] == "TREATS"
    assert rows[5]["pubmed_ids"] == ["21", "22", "21"]
    assert rows[5]["direct_evidence"] == " Therapeutic "
    assert rows[6]["predicate"] == "ASSOCIATED_WITH" and rows[6]["pubmed_ids"] == []
    assert rows[6]["head_id"] is None


def test_exposure_triplets(spark, golden_dir):
    t = jobs.exposure_triplets(spark, golden_dir)
    assert lines_of(t) == [1, 2, 3, 4]
    rows = {r["line_no"]: r for r in t.collect()}
    assert rows[1]["predicate"] == "CAUSES"
    assert rows[3]["predicate"] == "ASSOCIATED_WITH"
    assert rows[4]["predicate"] == "LINKED_TO"
    assert rows[4]["tail"] == "apoptosis" and rows[4]["tail_type"] == "Phenotype" and rows[4]["tail_id"] is None
    assert all(r["direct_evidence"] is None for r in rows.values())


def test_pheno_term_triplets(spark, golden_dir):
    t = jobs.pheno_term_triplets(spark, golden_dir)
    # Data lines start after two comment lines and a blank line.
    rows = {r["line_no"] - 3: r for r in t.collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1]["predicate"] == "INCREASES"
    assert rows[2]["predicate"] == "DECREASES"
    assert rows[4]["predicate"] == "ASSOCIATED_WITH"


def test_unified_triplets(spark, golden_dir):
    t = jobs.unified_triplets(spark, golden_dir).collect()
    got = sorted((r["source"][4:8], r["line_no"]) for r in t)
    assert got == [("chem", 1), ("chem", 2), ("chem", 5), ("chem", 6), ("expo", 1), ("expo", 4),
                   ("phen", 4), ("phen", 5), ("phen", 7)]


def test_counts(spark, golden_dir):
    by_source = {r["source"]: (r["triplets"], r["rank"]) for r in jobs.count_by_source(spark, golden_dir).collect()}
    assert by_source == {"CTD_chemicals_diseases": (4, 1), "CTD_pheno_term_ixns": (3, 2), "CTD_exposure_events": (2, 3)}
    by_pred = {r["predicate"]: r["triplets"] for r in jobs.count_by_predicate(spark, golden_dir).collect()}
    assert by_pred == {"ASSOCIATED_WITH": 3, "MARKER_MECHANISM": 1, "TREATS": 1, "CAUSES": 1, "LINKED_TO": 1,
                       "INCREASES": 1, "DECREASES": 1}


def test_etl_funnel(spark, golden_dir):
    f = {r["source"]: (r["loaded"], r["cleaned"], r["produced"], r["skipped"], r["unified"], r["removed"])
         for r in jobs.etl_funnel(spark, golden_dir).collect()}
    assert f == {
        "CTD_chemicals_diseases": (8, 5, 5, 0, 4, 1),
        "CTD_exposure_events": (6, 5, 4, 0, 2, 2),
        "CTD_pheno_term_ixns": (5, 3, 3, 0, 3, 0),
    }


def test_quarantine_reasons(spark, golden_dir):
    q = {(r["source"][4:8], r["line_no"]): r["reason"] for r in jobs.quarantine_feed_rows(spark, golden_dir).collect()}
    assert q == {
        ("chem", 3): "duplicate", ("chem", 7): "self_loop", ("chem", 8): "missing_head",
        ("expo", 5): "missing_tail", ("expo", 6): "self_loop",
        ("phen", 6): "duplicate", ("phen", 8): "missing_tail",
    }


def test_build_nodes(spark, golden_dir):
    nodes = {r["ontology_id"]: (r["name"], r["node_type"]) for r in jobs.build_nodes(spark, golden_dir).collect()}
    assert sorted(nodes) == sorted(["C1", "C2", "C3", "Arsenic", "MESH:D1", "MESH:D2", "MESH:D3", "apoptosis",
                                    "GO:1", "GO:2"])
    assert nodes["C1"] == ("Lead", "Chemical")
    assert nodes["apoptosis"] == ("apoptosis", "Phenotype")


def test_build_edges(spark, golden_dir):
    edges = jobs.build_edges(spark, golden_dir).collect()
    assert len(edges) == 10
    keyed = {(r["src"], r["dst"], r["predicate"], r["source"]): r["pubmed_ids"] for r in edges}
    # The first line of a repeated relation keeps its evidence; LEAD (line 4) merges into line 2.
    assert keyed[("C1", "MESH:D1", "ASSOCIATED_WITH", "CTD_chemicals_diseases")] == ["13"]
    assert keyed[("C1", "MESH:D1", "ASSOCIATED_WITH", "CTD_exposure_events")] == ["43"]
    assert keyed[("C1", "MESH:D1", "CAUSES", "CTD_exposure_events")] == ["41"]
    assert keyed[("C3", "apoptosis", "LINKED_TO", "CTD_exposure_events")] == ["44"]


def test_example_questions(spark, golden_dir):
    causing = [(r["chemical"], r["evidence"]) for r in jobs.chemicals_causing(spark, golden_dir).collect()]
    assert causing == [("Lead", ["41"])]
    outcomes = jobs.outcomes_of_chemical(spark, golden_dir).collect()
    assert len(outcomes) == 5
    treating = [(r["chemical"], r["evidence"]) for r in jobs.chemicals_treating(spark, golden_dir).collect()]
    assert treating == [("Metformin", ["21", "22", "21"])]


def test_stored_graph_is_never_changed(spark, workdir):
    from conftest import chem_disease_rows

    folder = write_tables(
        spark, workdir,
        chem=chem_disease_rows([("Lead", "C1", "Alopecia", "MESH:D1", None, "99")]),
        exposure=[], pheno=[],
        nodes=[("C1", "Plumbum", "Chemical")],
        edges=[("C1", "MESH:D1", "ASSOCIATED_WITH", "CTD_chemicals_diseases", ["1"])],
    )
    assert jobs.merge_new_edges(spark, folder).count() == 0
    assert [r["ontology_id"] for r in jobs.merge_new_nodes(spark, folder).collect()] == ["MESH:D1"]
    drift = jobs.node_name_drift(spark, folder).collect()
    assert [(r["stored_name"], r["feed_name"]) for r in drift] == [("Plumbum", "Lead")]
