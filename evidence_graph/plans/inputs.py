"""Shared inputs of the named jobs: landed feeds, annotated feeds, triplets and graphs.

Everything here is a lazy DataFrame over the tables of one folder; each job composes the
pieces it needs into a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from evidence_graph.operators import graph as G
from evidence_graph.operators.triplets import ANNOTATORS, TRIPLET_COLUMNS, feed_triplets
from evidence_graph.operators.unify import union_feeds, unified_triplets
from evidence_graph.plans.store import GraphStore
from evidence_graph.session import stored
from evidence_graph.sources.feeds import FEEDS, feed_rows, landed_table, read_table

# Triplet counts of a complete load of each source; a source whose stored edges reach its
# count is not merged again.
EXPECTED_TRIPLETS = {
    "CTD_chemicals_diseases": 3602856,
    "CTD_exposure_events": 6087,
    "CTD_pheno_term_ixns": 169334,
}

TRIPLET_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("head", T.StringType()), T.StructField("head_id", T.StringType()),
    T.StructField("head_type", T.StringType()), T.StructField("predicate", T.StringType()),
    T.StructField("tail", T.StringType()), T.StructField("tail_id", T.StringType()),
    T.StructField("tail_type", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("pubmed_ids", T.ArrayType(T.StringType())), T.StructField("direct_evidence", T.StringType()),
    T.StructField("source_rank", T.IntegerType()), T.StructField("ingested_at", T.TimestampType()),
])


def empty_triplets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRIPLET_SCHEMA)


def landed_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Landed tables of the feeds, keyed by source, in precedence order; an absent one is empty."""
    return {feed.source: landed_table(spark, tables_dir, feed) for feed in FEEDS}


def annotated_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Annotated lines of the feeds, keyed by source."""
    return {feed.source: ANNOTATORS[feed.source](feed_rows(spark, tables_dir, feed)) for feed in FEEDS}


def per_feed_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feeds' triplets (each reduced by its own keep-first step), unioned.

    The feeds are annotated separately and reduced together in one shuffle.
    """
    union = union_feeds(annotated_feeds(spark, tables_dir).values())
    return feed_triplets(union) if union is not None else empty_triplets(spark)


def unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified triplets, keeping ``source_rank`` and ``ingested_at``."""
    return unified_triplets(annotated_feeds(spark, tables_dir).values(), empty_triplets(spark))


def unified_public(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unified(spark, tables_dir).select(*TRIPLET_COLUMNS)


def stored_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "graph_nodes"), read_table(spark, tables_dir, "graph_edges")


def open_store(spark: SparkSession, store_dir: str) -> GraphStore:
    """The graph that ``load_graph`` stored in a folder."""
    store = GraphStore(spark, store_dir)
    if not store.version:
        raise FileNotFoundError(f"no loaded graph in {store_dir}")
    return store


def loaded_graph(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                 materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of the loaded graph.

    With ``store_dir``, the folder that an earlier ``load_graph`` wrote, the stored tables are
    read as they are: the feeds are not touched, and filters reach the files. Without it, the
    graph is what a load of the current feeds would give. With ``materialize`` that is computed
    once and stored in the session's shared folder, for jobs that read it several times.
    """
    if store_dir is not None:
        store = open_store(spark, store_dir)
        return store.nodes(), store.edges()
    nodes, edges = stored_graph(spark, tables_dir)
    triplets = per_feed_triplets(spark, tables_dir)
    if materialize:
        triplets = stored(triplets, "triplets")
    nodes, edges = G.loaded_graph(spark, nodes, edges, triplets, EXPECTED_TRIPLETS)
    if materialize:
        nodes, edges = stored(nodes, "loaded-nodes"), stored(edges, "loaded-edges")
    return nodes, edges
