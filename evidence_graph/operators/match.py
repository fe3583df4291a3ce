"""One-hop graph queries: the pattern head–relation–tail as a table.

Node-name filters are applied to the node table before it is joined to the edges, and
predicate and source filters to the edges before the join, so the join only sees rows that
can match. The example questions are limited queries over the same table with a total
order, so their first rows are reproducible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.functions.text import lower

# Total order of one-hop rows used wherever a query keeps only its first rows.
MATCH_ORDER = ["head", "tail", "predicate", "source", "src", "dst"]
ONE_HOP_COLUMNS = ["src", "head", "head_type", "predicate", "dst", "tail", "tail_type", "source", "evidence"]


# Finds the nodes whose names contain a term.
NameSearch = Callable[[str], DataFrame]


def name_contains(name: str | Column, term: str) -> Column:
    """Case-insensitive literal substring test: the lowercased term inside the lowercased name."""
    return lower(name).contains(F.lower(F.lit(term)))


def match_edges(nodes: DataFrame, edges: DataFrame, head_contains: str | None = None,
                tail_contains: str | None = None, predicate: str | None = None,
                source: str | None = None, named: NameSearch | None = None) -> DataFrame:
    """Edges whose two endpoints are nodes, with names and types, under optional filters.

    ``named`` finds the nodes for a name filter, where the graph has an index; without it all nodes are read.
    """
    named = named or (lambda term: nodes.filter(name_contains("name", term)))
    heads = (nodes if head_contains is None else named(head_contains)).select(
        F.col("ontology_id").alias("src"), F.col("name").alias("head"), F.col("node_type").alias("head_type"))
    tails = (nodes if tail_contains is None else named(tail_contains)).select(
        F.col("ontology_id").alias("dst"), F.col("name").alias("tail"), F.col("node_type").alias("tail_type"))
    if predicate is not None:
        edges = edges.filter(F.col("predicate") == predicate)
    if source is not None:
        edges = edges.filter(F.col("source") == source)
    return (
        edges.join(heads, "src").join(tails, "dst")
        .select("src", "head", "head_type", "predicate", "dst", "tail", "tail_type", "source",
                F.col("pubmed_ids").alias("evidence"))
    )


def first_matches(matches: DataFrame, limit: int) -> DataFrame:
    return matches.orderBy(*MATCH_ORDER).limit(limit)


def chemicals_causing(nodes: DataFrame, edges: DataFrame, term: str = "alopecia", limit: int = 10,
                      named: NameSearch | None = None) -> DataFrame:
    """'Which chemicals cause <term>?': heads of CAUSES edges into a node named like the term."""
    m = match_edges(nodes, edges, tail_contains=term, predicate="CAUSES", named=named)
    return first_matches(m, limit).select(F.col("head").alias("chemical"), "evidence")


def outcomes_of_chemical(nodes: DataFrame, edges: DataFrame, term: str = "lead", limit: int = 10,
                         named: NameSearch | None = None) -> DataFrame:
    """'What diseases are associated with <term>?': tails of any edge out of a node named like the term."""
    m = match_edges(nodes, edges, head_contains=term, named=named)
    return first_matches(m, limit).select(
        F.col("tail").alias("disease"), F.col("predicate").alias("relationship"), "evidence")


def chemicals_treating(nodes: DataFrame, edges: DataFrame, term: str = "diabet", limit: int = 10,
                       named: NameSearch | None = None) -> DataFrame:
    """'Which chemicals treat <term>?': heads of TREATS edges into a node named like the stem."""
    m = match_edges(nodes, edges, tail_contains=term, predicate="TREATS", named=named)
    return first_matches(m, limit).select(F.col("head").alias("chemical"), "evidence")


def register_graph_views(spark: SparkSession, nodes: DataFrame, edges: DataFrame, prefix: str = "") -> None:
    """Register ``nodes``, ``edges`` and the unfiltered ``one_hop`` table as temporary views."""
    nodes.createOrReplaceTempView(prefix + "nodes")
    edges.createOrReplaceTempView(prefix + "edges")
    match_edges(nodes, edges).createOrReplaceTempView(prefix + "one_hop")


def sql_over_graph(spark: SparkSession, nodes: DataFrame, edges: DataFrame, query: str,
                   args: dict | None = None) -> DataFrame:
    """Run a parameterised Spark SQL query over the ``nodes``, ``edges`` and ``one_hop`` views.

    Parameters are bound with named markers (``:term``), never spliced into the text.
    """
    register_graph_views(spark, nodes, edges)
    return spark.sql(query, args=args or {})
