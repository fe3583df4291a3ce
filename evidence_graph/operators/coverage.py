"""Curation reports: support behind an association, new literature, broad search terms, node merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidence_graph.functions.evidence import parse_pubmed_ids
from evidence_graph.functions.text import norm, present, release_of, staged, strip
from evidence_graph.operators.graph import EDGE_KEY
from evidence_graph.operators.qa import term_matches
from evidence_graph.sources.feeds import LINE_KEY

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def association_support(rows: DataFrame) -> DataFrame:
    """Per chemical and disease: curated and inferred lines, genes, best score and citations.

    Every line that names two different things counts, not only the first of its relation. A
    line is curated if it has direct evidence of any kind. Scores that are no decimal number
    are passed over. Citations are made distinct before they are counted, apart from the rest,
    so a pair on many lines is reduced map-side.
    """
    lines = staged(rows.dropDuplicates(LINE_KEY), [], {
        "h": present("chemicalname"), "t": present("diseasename"), "evidence": present("directevidence"),
        "gene": strip(present("inferencegenesymbol")), "score": strip(present("inferencescore")), "ids": parse_pubmed_ids("pubmedids")})
    lines = staged(lines.filter("h is not null and t is not null"), ["evidence", "gene", "score", "ids"],
                   {"chemical": norm("h"), "disease": norm("t")}).filter("chemical <> disease")
    pair = ["chemical", "disease"]
    counts = lines.groupBy(*pair).agg(
        F.count("evidence").cast("bigint").alias("curated"),
        F.count_if(F.col("evidence").isNull()).cast("bigint").alias("inferred"),
        F.countDistinct(F.when(F.col("gene") != "", F.col("gene"))).cast("bigint").alias("genes"),
        F.max(F.when(F.col("score").rlike(NUMBER), F.col("score").try_cast("double"))).alias("best_score"))
    cited = lines.select(*pair, F.explode("ids").alias("id")).distinct().groupBy(*pair).agg(
        F.count(F.lit(1)).cast("bigint").alias("citations"))
    return counts.join(cited, pair, "left").withColumn("citations", F.coalesce("citations", F.lit(0)).cast("bigint"))


def citation_recency(lines: DataFrame, unified: DataFrame) -> DataFrame:
    """Per source and release: unified triplets, and those that cite only new literature.

    ``lines`` are all data lines (file_name, pubmed_ids) of all feeds. A triplet's literature is
    new if it has any and no earlier release cites an id of it. The order of releases is that
    of their names.
    """
    first = (lines.select(release_of("file_name").alias("release"), F.explode("pubmed_ids").alias("id"))
             .groupBy("id").agg(F.min("release").alias("first_release")))
    triplets = unified.select("source", *LINE_KEY, release_of("file_name").alias("release"), "pubmed_ids")
    key = ["source", "release", *LINE_KEY]
    new = (triplets.select(*key, F.explode("pubmed_ids").alias("id")).join(first, "id")
           .groupBy(*key).agg(F.min("first_release").alias("earliest")).filter("earliest >= release")
           .groupBy("source", "release").agg(F.count(F.lit(1)).alias("new_literature")))
    return (triplets.groupBy("source", "release").agg(F.count(F.lit(1)).cast("bigint").alias("triplets"))
            .join(new, ["source", "release"], "left")
            .withColumn("new_literature", F.coalesce("new_literature", F.lit(0)).cast("bigint")))


def question_term_coverage(patterns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per search term of the valid patterns: questions that use it, and nodes whose name contains it."""
    used = (patterns.filter("valid").select("question_id", F.explode(F.array("head_contains", "tail_contains")).alias("term"))
            .select("question_id", F.lower("term").alias("term")).filter("term <> ''"))
    terms = used.groupBy("term").agg(F.countDistinct("question_id").cast("bigint").alias("questions"))
    found = term_matches(terms.select("term"), nodes).groupBy("term").agg(F.count(F.lit(1)).alias("nodes"))
    total = nodes.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (terms.join(found, "term", "left").withColumn("nodes", F.coalesce("nodes", F.lit(0)).cast("bigint"))
            .withColumn("share", F.when(total > 0, F.col("nodes") / total)))


def phenotype_node_merge_plan(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges that move when a phenotype's name node is merged into its id node.

    ``pairs`` holds name_key and id_key. An edge collides if its new key is taken by an edge of
    the graph, or by another moving edge in any row of the plan.
    """
    e, pairs = edges.select(*EDGE_KEY), pairs.select("name_key", "id_key").distinct()
    moving = (pairs.join(e, F.col("name_key") == F.col("src")).unionByName(pairs.join(e, F.col("name_key") == F.col("dst"))).distinct())
    new = lambda end: F.when(F.col(end) == F.col("name_key"), F.col("id_key")).otherwise(F.col(end))
    plan = moving.withColumn("new_src", new("src")).withColumn("new_dst", new("dst"))
    key = ["new_src", "new_dst", "predicate", "source"]
    taken = e.select(F.col("src").alias("new_src"), F.col("dst").alias("new_dst"), "predicate", "source", F.lit(True).alias("taken"))
    shared = plan.select(*key, "src", "dst").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("movers"))
    return (plan.join(shared, key).join(taken.distinct(), key, "left")
            .select("name_key", "id_key", "src", "dst", "predicate", "source", "new_src", "new_dst",
                    (F.coalesce("taken", F.lit(False)) | (F.col("movers") > 1)).alias("collides")))
