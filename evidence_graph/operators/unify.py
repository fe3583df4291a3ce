"""Cross-feed unification of triplets.

One triplet survives per case-insensitive ``(lower(head), predicate, lower(tail))``: the one
from the earliest feed and, within a feed, the first line in file order. The per-feed
keep-first step does not change this result (its raw key determines the unified key and both
keep the earliest line), so unification reads the feeds' candidate lines directly and needs a
single shuffle instead of one per feed plus one more.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidence_graph.functions.text import lower
from evidence_graph.operators.dedup import keep_first
from evidence_graph.operators.triplets import TRIPLET_COLUMNS, UNIFIED_ORDER, candidates


def union_feeds(frames: Iterable[DataFrame]) -> DataFrame | None:
    """Bag union of per-feed frames (already carrying ``source_rank``)."""
    frames = list(frames)
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b), frames)


def unify(rows: DataFrame) -> DataFrame:
    """Keep the first row per unified key, by feed precedence then file order."""
    keyed = rows.withColumn("_uh", lower("head")).withColumn("_ut", lower("tail"))
    return keep_first(keyed, ["_uh", "predicate", "_ut"], UNIFIED_ORDER).drop("_uh", "_ut")


def unified_triplets(annotated: Iterable[DataFrame], empty: DataFrame) -> DataFrame:
    """Unified triplets over annotated feeds; ``empty`` is returned when there are none.

    Keeps ``source_rank`` and ``ingested_at``; select :data:`TRIPLET_COLUMNS` for the public
    shape.
    """
    union = union_feeds(candidates(a) for a in annotated)
    if union is None:
        return empty
    return unify(union).select(*TRIPLET_COLUMNS, "source_rank", "ingested_at")


def merged_evidence(annotated: Iterable[DataFrame]) -> DataFrame:
    """All citations each unified relation's duplicate lines carried across feeds.

    Every candidate line (the keep-first step skipped) is grouped by the unified key; per
    group ``all_ids`` is the sorted distinct union of their ids, ``kept`` the first line's
    distinct id count and ``lost`` the ids only other lines carried. The first line, which
    unification keeps, is found by the same aggregation, so the feeds are read once. Most relations
    are on one or two lines, so lines are brought together by key as they are: combining them before
    that would sort all of a task's input and save next to nothing.
    """
    key = ["_uh", "predicate", "_ut"]
    line = F.struct(*UNIFIED_ORDER, F.size(F.array_distinct("pubmed_ids")).cast("bigint").alias("kept"))
    lines = (
        union_feeds(candidates(a) for a in annotated)
        .select(lower("head").alias("_uh"), "predicate", lower("tail").alias("_ut"), line.alias("line"), "pubmed_ids")
        .repartition(*key)
    )
    return (
        lines.groupBy(*key)
        .agg(F.min("line").alias("line"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("pubmed_ids")))).alias("all_ids"))
        .select("line.file_name", "line.line_no", "all_ids", "line.kept")
        .withColumn("lost", (F.size("all_ids") - F.col("kept")).cast("bigint"))
    )
