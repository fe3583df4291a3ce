"""Named jobs: each takes a session and the folder holding the input tables, and returns a
DataFrame. Jobs that write (exports, graph loads, model calls) take an output folder too;
without one they write to a new folder under the session's shared folder. Jobs over the loaded graph take ``store_dir``, the
folder of an earlier ``load_graph``, and then query it as it is stored.

Input tables of a folder: ``chem_disease_rows``, ``exposure_rows``, ``pheno_lines`` (landed
feeds), ``graph_nodes``, ``graph_edges`` (the stored graph), ``questions`` and
``completions`` (question answering).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from evidence_graph.operators import analytics as A
from evidence_graph.operators import coverage as C
from evidence_graph.operators import discovery as D
from evidence_graph.operators import graph as G
from evidence_graph.operators import match as M
from evidence_graph.operators import qa as Q
from evidence_graph.operators import reports as R
from evidence_graph.operators.triplets import (
    ANNOTATORS,
    TRIPLET_COLUMNS,
    candidates,
    classify_lines,
    counted_triplets,
    feed_triplets,
    raw_relations,
)
from evidence_graph.operators.unify import merged_evidence as merged_evidence_op
from evidence_graph.operators.unify import union_feeds
from evidence_graph.plans import load as L
from evidence_graph.plans.inputs import (
    EXPECTED_TRIPLETS,
    annotated_feeds,
    landed_feeds,
    loaded_graph,
    open_store,
    per_feed_triplets,
    stored_graph,
    unified,
    unified_public,
)
from evidence_graph.session import new_version, run_dir, shared_dir
from evidence_graph.sources import feeds as S
from evidence_graph.sources.sinks import write_import_files


# --- scans -------------------------------------------------------------------------------

def scan_chem_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.scan_chem_disease(S.landed_table(spark, tables_dir, S.CHEM_DISEASE))


def scan_exposure_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.scan_exposure_events(S.landed_table(spark, tables_dir, S.EXPOSURE))


def scan_pheno_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.scan_pheno_term(S.landed_table(spark, tables_dir, S.PHENO_TERM))


def feed_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.feed_inventory(landed_feeds(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_files(landed_feeds(spark, tables_dir))


# --- triplets ----------------------------------------------------------------------------

def _feed_triplets(spark: SparkSession, tables_dir: str, feed: S.Feed, counts: Observation | None) -> DataFrame:
    """One feed's triplets; with ``counts``, running them also counts lines loaded, cleaned, produced and skipped."""
    annotated = ANNOTATORS[feed.source](S.feed_rows(spark, tables_dir, feed))
    return feed_triplets(annotated).select(*TRIPLET_COLUMNS) if counts is None else counted_triplets(annotated, counts)


def chem_disease_triplets(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    return _feed_triplets(spark, tables_dir, S.CHEM_DISEASE, counts)


def exposure_triplets(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    return _feed_triplets(spark, tables_dir, S.EXPOSURE, counts)


def pheno_term_triplets(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    return _feed_triplets(spark, tables_dir, S.PHENO_TERM, counts)


def unified_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unified_public(spark, tables_dir)


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(union_feeds(annotated_feeds(spark, tables_dir).values())).filter(F.col("reason").isNotNull()).select(
        "source", "file_name", "line_no", "reason")


def write_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write quarantined lines to a new version of their own table (partitioned by source)."""
    version = new_version(out_path)
    quarantine_feed_rows(spark, tables_dir).write.mode("errorifexists").partitionBy("source").parquet(version)
    return spark.read.parquet(version).select("source", "file_name", "line_no", "reason")


def etl_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    relations = raw_relations(union_feeds(annotated_feeds(spark, tables_dir).values()), counted=False)
    lines = union_feeds(S.feed_rows(spark, tables_dir, f).select(F.lit(f.source).alias("source"), *S.LINE_KEY) for f in S.FEEDS)
    return R.etl_funnel(spark, relations, S.line_blocks(lines, "source"))


def count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by_source(unified(spark, tables_dir))


def count_by_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_by_predicate(unified(spark, tables_dir))


def predicate_source_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.predicate_source_matrix(unified(spark, tables_dir))


def citation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.citation_counts(unified(spark, tables_dir))


def release_new_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.release_new_triplets(unified(spark, tables_dir))


def merged_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_evidence_op(annotated_feeds(spark, tables_dir).values())


def approx_distinct_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = unified(spark, tables_dir).select("source", F.explode_outer("pubmed_ids").alias("pmid"))
    return ids.rollup("source").agg(F.approx_count_distinct("pmid", 0.01).cast("double").alias("citations"))


def approx_top_chemicals(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Chemicals on more than ``share`` of the chemical–disease lines, with their line counts.

    Counts are exact (a grouped count combined map-side), which the heavy-hitter bound allows.
    """
    lines = scan_chem_disease(spark, tables_dir)
    total = lines.count()
    key = F.coalesce("chemicalid", "chemicalname")
    return (
        lines.select(key.alias("chemical_key")).filter("chemical_key is not null")
        .groupBy("chemical_key").agg(F.count(F.lit(1)).cast("double").alias("lines"))
        .filter(F.col("lines") > F.lit(share * total))
    )


def unify_and_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "export")
    reports = L.unify_and_export(unified(spark, tables_dir), etl_funnel(spark, tables_dir), out_dir)
    return reports["triplets"].select(*TRIPLET_COLUMNS)


def triplets_from_feed_files(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """From a folder of feed files to unified triplets.

    A new folder under ``out_dir`` gets the landed feeds (``tables``), their typed tables
    (``typed``) and the exports (``export``).
    """
    out = new_version(out_dir) if out_dir else run_dir(spark, "feed-files")
    tables = os.path.join(out, "tables")
    S.land_feed_files(spark, feed_dir, tables)
    for feed, scan in ((S.CHEM_DISEASE, scan_chem_disease), (S.EXPOSURE, scan_exposure_events), (S.PHENO_TERM, scan_pheno_term)):
        scan(spark, tables).write.parquet(os.path.join(out, "typed", f"{feed.table}.parquet"))
    return unify_and_export(spark, tables, os.path.join(out, "export")).drop("file_name", "line_no")


# --- graph construction ------------------------------------------------------------------

def build_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.build_nodes(per_feed_triplets(spark, tables_dir))


def build_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.build_edges(per_feed_triplets(spark, tables_dir))


def merge_new_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, _ = stored_graph(spark, tables_dir)
    return G.new_nodes(build_nodes(spark, tables_dir), nodes)


def merge_new_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, edges = stored_graph(spark, tables_dir)
    return G.new_edges(build_edges(spark, tables_dir), edges)


def load_graph(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the feeds into a store, which begins with the stored graph; return node and edge totals."""
    nodes, edges = stored_graph(spark, tables_dir)
    store = L.GraphStore(spark, store_dir or run_dir(spark, "graph"))
    return L.load_graph(spark, store, per_feed_triplets(spark, tables_dir), EXPECTED_TRIPLETS, nodes, edges)


def load_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, edges = stored_graph(spark, tables_dir)
    return G.load_status(spark, edges, EXPECTED_TRIPLETS).drop("source_rank")


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.graph_summary(*stored_graph(spark, tables_dir))


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dangling_edges(*stored_graph(spark, tables_dir))


def stale_stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, edges = stored_graph(spark, tables_dir)
    return A.stale_stored_edges(edges, build_edges(spark, tables_dir))


def stored_edge_evidence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges whose current feed lines carry citations the stored edge lacks."""
    _, edges = stored_graph(spark, tables_dir)
    lines = union_feeds(candidates(a) for a in annotated_feeds(spark, tables_dir).values())
    return A.stored_edge_evidence_gaps(edges, G.edge_rows(lines))


def refresh_stored_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored graph brought up to the current feeds, written as new versions of its two tables.

    Under ``out_dir``, nodes are written before the edges that use them; the graph read from is
    left as it is. Returns the edges, each with what changed.
    """
    out_dir = out_dir or run_dir(spark, "refreshed-graph")
    nodes, edges = stored_graph(spark, tables_dir)
    lines = union_feeds(candidates(a) for a in annotated_feeds(spark, tables_dir).values())
    shared_dir(spark)
    lines = lines.select(*G.OCCURRENCE_ORDER, "head", "head_id", "head_type", "predicate", "tail", "tail_id", "tail_type", "source", "pubmed_ids").checkpoint()
    new = G.new_nodes(G.build_nodes(lines), nodes)
    nodes.select(*G.NODE_COLUMNS).unionByName(new).write.parquet(new_version(os.path.join(out_dir, "nodes")))
    version = new_version(os.path.join(out_dir, "edges"))
    refreshed = D.refreshed_edges(edges, G.edge_rows(lines))
    refreshed.write.partitionBy("source").parquet(version)
    return spark.read.schema(refreshed.schema).parquet(version).select(*refreshed.columns)


def export_graph_for_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored graph as files for a graph database's bulk import; each run makes a new version."""
    return write_import_files(*stored_graph(spark, tables_dir), new_version(out_dir) if out_dir else run_dir(spark, "import-files"))


def repurposing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chemicals that may help against a disease, as they act like its known treatments."""
    return D.repurposing_candidates(*stored_graph(spark, tables_dir))


def node_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes, _ = stored_graph(spark, tables_dir)
    return A.node_name_drift(nodes, build_nodes(spark, tables_dir))


def id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.id_name_conflicts(per_feed_triplets(spark, tables_dir))


# --- the loaded graph --------------------------------------------------------------------

def split_phenotype_nodes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    nodes, _ = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    return A.split_phenotype_nodes(nodes)


def evidence_free_edges(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    _, edges = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    return A.evidence_free_edges(edges)


def graph_components(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    shared_dir(spark)
    return A.connected_components(*loaded_graph(spark, tables_dir, store_dir))


def node_degree(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return A.node_degree(*loaded_graph(spark, tables_dir, store_dir, materialize=False))


def top_hub_nodes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    nodes, edges = loaded_graph(spark, tables_dir, store_dir)
    return A.top_hub_nodes(nodes, A.node_degree(nodes, edges))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return A.approx_degree_quantiles(A.node_degree(*loaded_graph(spark, tables_dir, store_dir, materialize=False)))


def chemical_profile(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return A.chemical_profile(*loaded_graph(spark, tables_dir, store_dir))


def top_chemicals_per_disease(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return A.top_chemicals_per_disease(*loaded_graph(spark, tables_dir, store_dir, materialize=False))


def conflicting_relations(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    _, edges = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    return A.conflicting_relations(edges)


def cross_source_agreement(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    _, edges = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    return A.cross_source_agreement(edges)


def shared_outcome_chemical_pairs(spark: SparkSession, tables_dir: str, threshold: int = 3, store_dir: str | None = None) -> DataFrame:
    return A.shared_outcome_chemical_pairs(*loaded_graph(spark, tables_dir, store_dir), threshold=threshold)


def _named(spark: SparkSession, store_dir: str | None) -> M.NameSearch | None:
    return open_store(spark, store_dir).named if store_dir is not None else None


def match_edges(spark: SparkSession, tables_dir: str, head_contains: str | None = None,
                tail_contains: str | None = None, predicate: str | None = None,
                source: str | None = None, store_dir: str | None = None) -> DataFrame:
    """One-hop matches; the views ``graph_nodes``, ``graph_edges`` and ``graph_one_hop`` show the whole graph to SQL."""
    nodes, edges = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    M.register_graph_views(spark, nodes, edges, "graph_")
    return M.match_edges(nodes, edges, head_contains, tail_contains, predicate, source, _named(spark, store_dir))


def chemicals_causing(spark: SparkSession, tables_dir: str, term: str = "alopecia", store_dir: str | None = None) -> DataFrame:
    return M.chemicals_causing(*loaded_graph(spark, tables_dir, store_dir, materialize=False), term=term, named=_named(spark, store_dir))


def outcomes_of_chemical(spark: SparkSession, tables_dir: str, term: str = "lead", store_dir: str | None = None) -> DataFrame:
    return M.outcomes_of_chemical(*loaded_graph(spark, tables_dir, store_dir, materialize=False), term=term, named=_named(spark, store_dir))


def chemicals_treating(spark: SparkSession, tables_dir: str, term: str = "diabet", store_dir: str | None = None) -> DataFrame:
    return M.chemicals_treating(*loaded_graph(spark, tables_dir, store_dir, materialize=False), term=term, named=_named(spark, store_dir))


# The parameterised query run by default: chemicals of the edges into nodes named like a
# term, with how many edges and citations support each.
GRAPH_SQL = """
SELECT head AS chemical, predicate, count(*) AS edges, sum(size(evidence)) AS citations
FROM one_hop
WHERE contains(lower(tail), lower(:term))
GROUP BY head, predicate
"""


def sql_over_graph(spark: SparkSession, tables_dir: str, query: str = GRAPH_SQL,
                   args: dict | None = None, store_dir: str | None = None) -> DataFrame:
    nodes, edges = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    return M.sql_over_graph(spark, nodes, edges, query, args if args is not None else {"term": "disease"})


# --- question answering ------------------------------------------------------------------

def extract_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.extract_patterns(S.read_table(spark, tables_dir, "completions"))


def retrieve_evidence(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    nodes, edges = loaded_graph(spark, tables_dir, store_dir)
    kept = {}
    if store_dir is not None:
        store = open_store(spark, store_dir)
        kept = {"names": store.names(), "totals": store.totals()}
    return Q.retrieve_evidence(extract_patterns(spark, tables_dir), nodes, edges, **kept)


def answer_questions(spark: SparkSession, tables_dir: str, model: Q.Model = Q.template_answer_model,
                     store_dir: str | None = None, graph_dir: str | None = None) -> DataFrame:
    """Answers to all questions; model outputs are kept in ``store_dir``, ``graph_dir`` is a loaded graph."""
    questions = S.read_table(spark, tables_dir, "questions")
    patterns = extract_patterns(spark, tables_dir)
    retrieved = retrieve_evidence(spark, tables_dir, graph_dir)
    return Q.answer_questions(spark, questions, patterns, retrieved, model, store_dir or run_dir(spark, "answers"))


def generate_query_patterns(spark: SparkSession, tables_dir: str, model: Q.Model = Q.rule_pattern_model,
                            store_dir: str | None = None) -> DataFrame:
    questions = S.read_table(spark, tables_dir, "questions")
    return Q.generate_query_patterns(spark, questions, model, store_dir or run_dir(spark, "completions"))


def ask_stored_graph(spark: SparkSession, tables_dir: str, pattern_model: Q.Model = Q.rule_pattern_model,
                     answer_model: Q.Model = Q.template_answer_model, store_dir: str | None = None) -> DataFrame:
    """From question to cited answer over the stored graph; replies of both models are kept in ``store_dir``."""
    store_dir = store_dir or run_dir(spark, "ask")
    questions = S.read_table(spark, tables_dir, "questions")
    replies = Q.generate_query_patterns(spark, questions, pattern_model, os.path.join(store_dir, "patterns"), attempts=1)
    patterns = Q.extract_patterns(replies)
    retrieved = Q.retrieve_evidence(patterns, *stored_graph(spark, tables_dir))
    return Q.answer_questions(spark, questions, patterns, retrieved, answer_model, os.path.join(store_dir, "answers"))


def link_question_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nodes that each question names."""
    nodes, _ = stored_graph(spark, tables_dir)
    return D.question_entities(S.read_table(spark, tables_dir, "questions"), nodes)


def question_evidence_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of cited relations between the nodes that a question names, however far apart."""
    nodes, edges = stored_graph(spark, tables_dir)
    return D.evidence_paths(link_question_entities(spark, tables_dir), nodes, edges)


def pattern_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions = S.read_table(spark, tables_dir, "questions")
    return R.pattern_outcomes(questions, extract_patterns(spark, tables_dir), retrieve_evidence(spark, tables_dir))


def repeated_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_questions(S.read_table(spark, tables_dir, "questions"))


def completion_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    completions = S.read_table(spark, tables_dir, "completions")
    return R.completion_retries(completions, Q.extract_patterns(completions))


# --- curation ----------------------------------------------------------------------------

def association_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each chemical–disease association is curated, and how much inferred."""
    return C.association_support(S.landed_table(spark, tables_dir, S.CHEM_DISEASE))


def citation_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which releases bring new literature rather than known citations."""
    lines = union_feeds(a.select("file_name", "pubmed_ids") for a in annotated_feeds(spark, tables_dir).values())
    return C.citation_recency(lines, unified(spark, tables_dir))


def question_term_coverage(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Search terms of questions, with how many nodes they match."""
    nodes, _ = loaded_graph(spark, tables_dir, store_dir, materialize=False)
    return C.question_term_coverage(extract_patterns(spark, tables_dir), nodes)


def phenotype_node_merge_plan(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """What merging phenotypes stored under name and id would move."""
    nodes, edges = loaded_graph(spark, tables_dir, store_dir)
    return C.phenotype_node_merge_plan(A.split_phenotype_nodes(nodes), edges)
