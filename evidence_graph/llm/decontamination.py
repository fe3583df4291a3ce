"""Find benchmark items inside documents.

A test item is short and a document may be long, so their Jaccard similarity says little; what
counts is containment, the share of the item's shingles that the document holds. MinHash
estimates it from the item's side: the item's least shingle under a random order lies in the
document with a probability equal to the containment. So each item publishes a few such
shingles, and documents are searched for them. Items are partitioned by size: small ones
publish all shingles, larger ones a signature of fixed length. What the search finds is then
checked on whole shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.llm.common import let, read, saved, small_side, text_of

WORDS = 5
THRESHOLD = 0.8
SIGNATURE = 16
# At containment 0.8, fewer than 4 of 16 hits happen once in four million.
LEAST_HITS = 4


def shingles(text: Column) -> Column:
    """Distinct hashes of the runs of five words of a text, letters and digits only, in lower case.

    A text of one to four words is a single shingle of its own; one without words has none.
    """
    found = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(let(found, lambda w: F.when(
        F.size(w) >= WORDS, F.transform(F.sequence(F.lit(0), F.size(w) - WORDS), lambda i: F.xxhash64(
            *[F.get(w, i + k) for k in range(WORDS)])))
        .when(F.size(w) > 0, F.array(F.xxhash64(F.size(w), F.array_join(w, " "))))
        .otherwise(F.array().cast("array<bigint>"))))


def item_probes(items: DataFrame) -> DataFrame:
    """(h, item_id, hits): the shingles to search for, from (item_id, shingles) rows.

    Up to SIGNATURE shingles, all are published. Beyond, a shingle counts as many hits as it
    has least ranks among SIGNATURE random orders.
    """
    least = F.transform(F.sequence(F.lit(1), F.lit(SIGNATURE)), lambda k: F.array_min(F.transform(
        "shingles", lambda s: F.struct(F.xxhash64(k, s).alias("rank"), s.alias("h"))))["h"])
    small = F.size("shingles") <= SIGNATURE
    return (items.select("item_id", F.explode(F.when(small, F.col("shingles")).otherwise(least)).alias("h"))
            .groupBy("h", "item_id").agg(F.count(F.lit(1)).alias("hits")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that hold at least ``threshold`` of the shingles of a benchmark item.

    Returns doc_id, item_id, n_shingles of the item, n_found of them in the document, and
    containment, once for each pair. Items and documents without words match nothing. Item ids
    that repeat are read as one item with all the texts' shingles. Rows with a null id are
    left out, as no result could name them.
    """
    items = (benchmark.filter("item_id is not null").select("item_id", F.explode(shingles(text_of("text"))).alias("h"))
             .groupBy("item_id").agg(F.collect_set("h").alias("shingles"))
             .withColumn("n_shingles", F.size("shingles").cast("long")))
    items = saved(items, "benchmark-items")
    own = docs.filter("doc_id is not null").select("doc_id", text_of("text").alias("text"))
    in_docs = lambda d: d.select("doc_id", F.explode(shingles(F.col("text"))).alias("h"))

    needed = F.when(F.col("n_shingles") <= SIGNATURE, F.ceil(threshold * F.col("n_shingles") - 1e-9)).otherwise(LEAST_HITS)
    found = (in_docs(own).join(small_side(item_probes(items), "benchmark-probes"), "h")
             .groupBy("doc_id", "item_id").agg(F.sum("hits").alias("hits")))
    found = found.join(items.select("item_id", "n_shingles"), "item_id").filter(F.col("hits") >= needed)
    found = saved(found.select("doc_id", "item_id", "n_shingles"), "benchmark-candidates")

    suspects = small_side(found.select("doc_id").distinct(), "benchmark-suspects")
    whole = small_side(items.select("item_id", F.explode("shingles").alias("h")), "benchmark-shingles")
    counted = (in_docs(own.join(suspects, "doc_id", "left_semi")).distinct().join(whole, "h")
               .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n_found")))
    return (found.join(counted, ["doc_id", "item_id"])
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .filter(F.col("containment") >= threshold)
            .select("doc_id", "item_id", "n_shingles", "n_found", "containment"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, threshold).select("doc_id").distinct()
    return docs.join(small_side(leaks, "benchmark-leaks"), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a row of ``documents`` and an item of ``benchmark`` that it holds."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
