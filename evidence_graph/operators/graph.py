"""Property-graph construction from triplets: node and edge tables and insert-only merges.

A node is keyed by ``ontology_id``: the endpoint's id, or its name when the id is null or
empty. An edge is keyed by ``(src, dst, predicate, source)``. Both are named, typed and
evidenced by their *first occurrence*: feed precedence, then file order, then head before
tail. Merging into a stored graph is insert-only — stored rows never change — expressed as
a left anti join against the stored keys followed by an append.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.functions.evidence import node_key
from evidence_graph.operators.dedup import keep_first
from evidence_graph.sources.feeds import FEEDS

NODE_COLUMNS = ["ontology_id", "name", "node_type"]
EDGE_KEY = ["src", "dst", "predicate", "source"]
EDGE_COLUMNS = EDGE_KEY + ["pubmed_ids"]
OCCURRENCE_ORDER = ["source_rank", "file_name", "line_no"]


def endpoints(triplets: DataFrame) -> DataFrame:
    """Both endpoints of every triplet, with their key and occurrence order (head first)."""
    ends = F.array(
        F.struct(node_key("head_id", "head").alias("ontology_id"), F.col("head").alias("name"),
                 F.col("head_type").alias("node_type"), F.lit(0).alias("end")),
        F.struct(node_key("tail_id", "tail").alias("ontology_id"), F.col("tail").alias("name"),
                 F.col("tail_type").alias("node_type"), F.lit(1).alias("end")),
    )
    return triplets.select(*OCCURRENCE_ORDER, F.inline(ends))


def build_nodes(triplets: DataFrame) -> DataFrame:
    """One node per endpoint key, named and typed by its first occurrence."""
    return keep_first(endpoints(triplets), ["ontology_id"], OCCURRENCE_ORDER + ["end"]).select(*NODE_COLUMNS)


def edge_rows(triplets: DataFrame) -> DataFrame:
    """Every triplet as an edge row, keys computed, with its occurrence order."""
    return triplets.select(
        node_key("head_id", "head").alias("src"), node_key("tail_id", "tail").alias("dst"),
        "predicate", "source", "pubmed_ids", *OCCURRENCE_ORDER,
    )


def build_edges(triplets: DataFrame) -> DataFrame:
    """One edge per (src, dst, predicate, source), evidence from its first occurrence."""
    return keep_first(edge_rows(triplets), EDGE_KEY, OCCURRENCE_ORDER).select(*EDGE_COLUMNS)


def new_nodes(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Built nodes whose key is not stored yet."""
    return built.join(stored.select("ontology_id"), "ontology_id", "left_anti")


def new_edges(built: DataFrame, stored: DataFrame) -> DataFrame:
    """Built edges whose key is not stored yet; stored edges keep their evidence."""
    return built.join(stored.select(*EDGE_KEY), EDGE_KEY, "left_anti")


def edges_without_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges that lack the node at one end or at both."""
    heads, tails = (nodes.select(F.col("ontology_id").alias(end)) for end in ("src", "dst"))
    return edges.join(heads, "src", "left_anti").unionByName(
        edges.join(heads, "src", "left_semi").join(tails, "dst", "left_anti")).select(*EDGE_COLUMNS)


def edge_totals(edges: DataFrame) -> DataFrame:
    """How many edges each node has, by end (head or tail) and predicate."""
    ends = F.array(F.struct(F.col("src").alias("ontology_id"), F.lit("head").alias("end")),
                   F.struct(F.col("dst").alias("ontology_id"), F.lit("tail").alias("end")))
    return edges.select("predicate", F.inline(ends)).groupBy("ontology_id", "end", "predicate").agg(F.count(F.lit(1)).alias("edges"))


def expected_counts_frame(spark: SparkSession, expected: Mapping[str, int]) -> DataFrame:
    """The expected triplet count per source, one row per feed in precedence order."""
    rows = [(f.source, f.rank, expected.get(f.source)) for f in FEEDS]
    return spark.createDataFrame(rows, "source string, source_rank int, expected bigint")


def load_status(spark: SparkSession, stored_edges: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Per source: stored edge count, expected count and whether it counts as loaded.

    A source is complete when its stored edge count reaches the expected count. A source
    without an expected count is never complete, so it is always merged.
    """
    actual = stored_edges.groupBy("source").agg(F.count(F.lit(1)).alias("actual"))
    return (
        expected_counts_frame(spark, expected)
        .join(actual, "source", "left")
        .select(
            "source",
            F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
            "expected",
            F.coalesce(F.col("actual") >= F.col("expected"), F.lit(False)).alias("complete"),
            "source_rank",
        )
    )


def pending_triplets(spark: SparkSession, triplets: DataFrame, stored_edges: DataFrame,
                     expected: Mapping[str, int]) -> DataFrame:
    """Triplets of the sources that are not completely loaded yet.

    The status table has one row per feed, a fixed bound, so it is broadcast.
    """
    status = load_status(spark, stored_edges, expected).filter(~F.col("complete")).select("source")
    return triplets.join(F.broadcast(status), "source", "left_semi")


def loaded_graph(spark: SparkSession, stored_nodes: DataFrame, stored_edges: DataFrame,
                 triplets: DataFrame, expected: Mapping[str, int]) -> tuple[DataFrame, DataFrame]:
    """The graph after a resumable insert-only load of per-feed triplets, as lazy frames.

    Equal to merging the pending sources one by one in precedence order: first occurrence
    across feeds follows that order, and stored keys always win.
    """
    pending = pending_triplets(spark, triplets, stored_edges, expected)
    nodes = stored_nodes.select(*NODE_COLUMNS).unionByName(new_nodes(build_nodes(pending), stored_nodes))
    edges = stored_edges.select(*EDGE_COLUMNS).unionByName(new_edges(build_edges(pending), stored_edges))
    return nodes, edges


def graph_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: node and edge totals."""
    tagged = nodes.select(F.lit(1).alias("n"), F.lit(0).alias("e")).unionByName(
        edges.select(F.lit(0).alias("n"), F.lit(1).alias("e")))
    return tagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("edges"),
    )
