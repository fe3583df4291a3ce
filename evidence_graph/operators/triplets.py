"""Per-feed triplet extraction: clean a landed feed into evidence triplets.

Each feed is first *annotated*: every landed line gets the flags of the cleaning rules it
breaks, its raw deduplication key, and the triplet it would yield. From that one annotated
table four views are derived:

* :func:`candidates` — lines passing every row-level rule, before keep-first; the input of
  cross-feed unification, merged evidence and streaming merges;
* the per-feed triplets — candidates reduced to the first line per raw relation;
* :func:`classify_lines` — every distinct data line with the reason it yields no triplet,
  for quarantine;
* :func:`raw_relations` — how many lines each raw relation has, for the funnel report.

All row-level rules depend only on values inside the raw relation key, so they hold for a
whole key group and are applied before the keep-first shuffle, which then moves only lines
that can win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from evidence_graph.functions.evidence import (
    NODE_TYPES,
    PREDICATES,
    classify_action,
    classify_direct_evidence,
    classify_outcome,
    parse_pubmed_ids,
)
from evidence_graph.functions.text import norm, present, staged, strip
from evidence_graph.operators.dedup import keep_first
from evidence_graph.sources.feeds import (
    CHEM_DISEASE,
    EXPOSURE,
    LINE_KEY,
    PHENO_TERM,
    Feed,
)

# Columns of a triplet table, in order.
TRIPLET_COLUMNS = [
    "file_name", "line_no", "head", "head_id", "head_type", "predicate", "tail", "tail_id",
    "tail_type", "source", "pubmed_ids", "direct_evidence",
]

# File order within a feed, and precedence-then-file order across feeds.
FILE_ORDER = ["file_name", "line_no"]
UNIFIED_ORDER = ["source_rank", "file_name", "line_no"]

KEY_COLUMNS = ["_k0", "_k1", "_k2", "_k3"]


def _validation_failure(head: Column, tail: Column, head_type: Column, tail_type: Column,
                        predicate: Column, source: Column) -> Column:
    """Why a built triplet is invalid, or null when it is valid."""
    return (
        F.when(head.isNull(), F.lit("null_head"))
        .when(tail.isNull(), F.lit("null_tail"))
        .when(source.isNull(), F.lit("null_source"))
        .when(~F.coalesce(head_type.isin(*NODE_TYPES), F.lit(False)), F.lit("bad_head_type"))
        .when(~F.coalesce(tail_type.isin(*NODE_TYPES), F.lit(False)), F.lit("bad_tail_type"))
        .when(~F.coalesce(predicate.isin(*PREDICATES), F.lit(False)), F.lit("bad_predicate"))
    )


def _annotated(lines: DataFrame, feed: Feed, *, cells: dict[str, str], predicate: Column, tail: Column,
               tail_id: Column, tail_type: Column, evidence: str, direct_evidence: Column,
               missing_tail: Column, key: list[str]) -> DataFrame:
    """Annotate landed lines in stages, so each cell is cleaned once and reused by name.

    ``cells`` maps a working name to the raw feed column; stage one replaces missing values
    by null under the working name (``h``, ``h_id`` and ``rel`` are always present: head
    name, head id, relation text). Later stages refer to those names only, which keeps the
    generated code small.
    """
    cleaned = staged(
        lines, ["file_name", "line_no", "ingested_at"],
        {**{name: present(raw) for name, raw in cells.items()}, "pubmed_ids": parse_pubmed_ids(evidence)},
    )
    derived = staged(cleaned, cleaned.columns, {"predicate": predicate, "_tail": tail})
    keys = [F.col(k) for k in key] + [F.lit(None).cast("string")] * (len(KEY_COLUMNS) - len(key))
    out = derived.select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "ingested_at",
        F.col("h").isNull().alias("missing_head"),
        missing_tail.alias("missing_tail"),
        (norm("h") == norm("_tail")).alias("self_loop"),
        *[k.alias(n) for k, n in zip(keys, KEY_COLUMNS)],
        strip("h").alias("head"),
        F.col("h_id").alias("head_id"),
        F.lit("Chemical").alias("head_type"),
        "predicate",
        strip("_tail").alias("tail"),
        tail_id.alias("tail_id"),
        tail_type.alias("tail_type"),
        F.lit(feed.source).alias("source"),
        "pubmed_ids",
        direct_evidence.alias("direct_evidence"),
        F.lit(feed.rank).alias("source_rank"),
    )
    return out.withColumn(
        "invalid",
        _validation_failure(F.col("head"), F.col("tail"), F.col("head_type"), F.col("tail_type"),
                            F.col("predicate"), F.col("source")),
    )


def annotate_chem_disease(rows: DataFrame) -> DataFrame:
    """Annotate landed chemical–disease rows (ten named columns)."""
    return _annotated(
        rows, CHEM_DISEASE,
        cells={"h": "chemicalname", "h_id": "chemicalid", "t": "diseasename", "t_id": "diseaseid",
               "rel": "directevidence"},
        predicate=classify_direct_evidence("rel"), tail=F.col("t"), tail_id=F.col("t_id"),
        tail_type=F.lit("Disease"), evidence="pubmedids", direct_evidence=F.col("rel"),
        missing_tail=F.col("t").isNull(), key=["h", "predicate", "t"],
    )


def annotate_exposure(rows: DataFrame) -> DataFrame:
    """Annotate landed exposure rows (44 named columns).

    The tail is the event's disease when it names one, else its phenotype; a phenotype tail
    never carries an id.
    """
    has_disease = F.col("dn").isNotNull()
    return _annotated(
        rows, EXPOSURE,
        cells={"h": "exposurestressorname", "h_id": "exposurestressorid", "dn": "diseasename",
               "di": "diseaseid", "pn": "phenotypename", "rel": "outcomerelationship"},
        predicate=classify_outcome("rel"), tail=F.coalesce("dn", "pn"),
        tail_id=F.when(has_disease, F.col("di")),
        tail_type=F.when(has_disease, F.lit("Disease")).otherwise(F.lit("Phenotype")),
        evidence="reference", direct_evidence=F.lit(None).cast("string"),
        missing_tail=F.col("dn").isNull() & F.col("pn").isNull(), key=["h", "predicate", "dn", "pn"],
    )


def annotate_pheno_term(rows: DataFrame) -> DataFrame:
    """Annotate parsed chemical–phenotype rows (14 named columns)."""
    return _annotated(
        rows, PHENO_TERM,
        cells={"h": "chemicalname", "h_id": "chemicalid", "t": "phenotypename", "t_id": "phenotypeid",
               "rel": "interactionactions"},
        predicate=classify_action("rel"), tail=F.col("t"), tail_id=F.col("t_id"),
        tail_type=F.lit("Phenotype"), evidence="pubmedids", direct_evidence=F.lit(None).cast("string"),
        missing_tail=F.col("t").isNull(), key=["h", "predicate", "t"],
    )


ANNOTATORS = {
    CHEM_DISEASE.source: annotate_chem_disease,
    EXPOSURE.source: annotate_exposure,
    PHENO_TERM.source: annotate_pheno_term,
}


def candidates(annotated: DataFrame) -> DataFrame:
    """Lines that pass every row-level rule, before the keep-first step."""
    return annotated.filter(
        ~F.col("missing_head") & ~F.col("missing_tail") & ~F.col("self_loop")
        & F.col("invalid").isNull()
    )


def feed_triplets(annotated: DataFrame) -> DataFrame:
    """Per-feed triplets: the first line in file order per raw relation key.

    ``annotated`` may hold several feeds (a union of annotated feeds): keys never collide
    across feeds because the feed's rank is part of the key, so all feeds are reduced in
    one shuffle. Keeps ``source_rank`` and ``ingested_at`` for downstream ordering; select
    :data:`TRIPLET_COLUMNS` for the public shape.
    """
    kept = keep_first(candidates(annotated), ["source_rank", *KEY_COLUMNS], FILE_ORDER)
    return kept.select(*TRIPLET_COLUMNS, "source_rank", "ingested_at")


def chem_disease_triplets(rows: DataFrame) -> DataFrame:
    """Evidence triplets of the chemical–disease feed."""
    return feed_triplets(annotate_chem_disease(rows)).select(*TRIPLET_COLUMNS)


def exposure_triplets(rows: DataFrame) -> DataFrame:
    """Evidence triplets of the exposure-event feed."""
    return feed_triplets(annotate_exposure(rows)).select(*TRIPLET_COLUMNS)


def pheno_term_triplets(rows: DataFrame) -> DataFrame:
    """Evidence triplets of the parsed chemical–phenotype feed."""
    return feed_triplets(annotate_pheno_term(rows)).select(*TRIPLET_COLUMNS)


# Feeds whose self-loops are dropped after the keep-first step, not before it.
LATE_SELF_LOOPS = (EXPOSURE.rank,)


def raw_relations(annotated: DataFrame, self_loop_after_keep_first: tuple[int, ...] = LATE_SELF_LOOPS,
                  carried: Sequence[str] = ("head", "predicate", "tail"), counted: bool = True) -> DataFrame:
    """One row per raw relation of a feed: its distinct ``lines``, and the ``first`` of them.

    Without ``counted`` there is no ``lines``, and lines delivered twice need no shuffle of their own.

    ``cleaned`` tells whether the lines pass the feed's cleaning rules; all lines that do not are
    one row per feed, counted map-side. ``first`` holds the flags and the ``carried`` columns of
    the line that the keep-first step keeps.
    """
    passes = (~F.col("missing_head") & ~F.col("missing_tail")
              & (F.col("source_rank").isin(*self_loop_after_keep_first) | ~F.col("self_loop")))
    lines = annotated.dropDuplicates(["source_rank", *LINE_KEY]) if counted else annotated
    lines = lines.withColumn("cleaned", F.coalesce(passes, F.lit(False)))
    return lines.groupBy("source", "source_rank", "cleaned", *[F.when(F.col("cleaned"), F.col(k)).alias(k) for k in KEY_COLUMNS]).agg(
        *[F.count(F.lit(1)).alias("lines")] * counted,
        F.min(F.struct(*FILE_ORDER, "self_loop", "invalid", *carried)).alias("first"),
    ).drop(*KEY_COLUMNS)


def counted_triplets(annotated: DataFrame, counts: Observation) -> DataFrame:
    """The triplets of one feed; running them also fills ``counts``.

    ``counts.get`` then has the lines loaded, the lines cleaned (kept by the keep-first step), and
    of these the triplets produced and the lines skipped as invalid. Nothing is computed twice.
    """
    relations = raw_relations(annotated, carried=[c for c in TRIPLET_COLUMNS if c not in FILE_ORDER])
    whole = F.col("cleaned") & ~F.coalesce("first.self_loop", F.lit(False))
    produced, skipped = whole & F.col("first.invalid").isNull(), whole & F.col("first.invalid").isNotNull()
    seen = relations.observe(
        counts, F.coalesce(F.sum("lines"), F.lit(0)).alias("loaded"), F.count_if("cleaned").alias("cleaned"),
        F.count_if(produced).alias("produced"), F.count_if(skipped).alias("skipped"))
    return seen.filter(produced).select("first.*").select(*TRIPLET_COLUMNS)


def classify_lines(annotated: DataFrame, self_loop_after_keep_first: tuple[int, ...] = LATE_SELF_LOOPS) -> DataFrame:
    """Every distinct data line with ``reason``: why it yields no triplet, or null.

    ``annotated`` may hold several feeds. Reasons apply in the feed's own rule order:
    ``missing_head``, ``missing_tail``, then ``self_loop`` and ``duplicate`` — feeds whose rank
    is in ``self_loop_after_keep_first`` (exposure) check ``duplicate`` first — then
    ``invalid`` for a triplet that fails validation. ``kept`` marks lines that survive the
    keep-first step (for those feeds, self-loops included). The first line of each raw
    relation is found on a narrow projection with a window limit on both sides of its
    shuffle, then joined back by line key, so no relation group is ever gathered whole.
    """
    lines = annotated.dropDuplicates(["source_rank", *LINE_KEY])
    loop_late = F.col("source_rank").isin(*self_loop_after_keep_first)
    passes = ~F.col("missing_head") & ~F.col("missing_tail") & (loop_late | ~F.col("self_loop"))
    first = (
        lines.filter(passes)
        .select("source_rank", *KEY_COLUMNS, *FILE_ORDER)
        .withColumn("_r", F.row_number().over(
            Window.partitionBy("source_rank", *KEY_COLUMNS).orderBy(*FILE_ORDER)))
        .filter("_r = 1")
        .select(F.col("source_rank").alias("_w_rank"), F.lit(True).alias("_first"),
                *[F.col(c).alias("_w_" + c) for c in FILE_ORDER])
    )
    joined = lines.join(
        first,
        (F.col("source_rank") == F.col("_w_rank")) & (F.col("file_name") == F.col("_w_file_name"))
        & (F.col("line_no") == F.col("_w_line_no")),
        "left",
    ).withColumn("kept", passes & F.coalesce(F.col("_first"), F.lit(False)))
    dup = passes & ~F.col("kept")
    reason = (
        F.when(F.col("missing_head"), F.lit("missing_head"))
        .when(F.col("missing_tail"), F.lit("missing_tail"))
        .when(~loop_late & F.col("self_loop"), F.lit("self_loop"))
        .when(dup, F.lit("duplicate"))
        .when(loop_late & F.col("self_loop"), F.lit("self_loop"))
        .when(F.col("invalid").isNotNull(), F.lit("invalid"))
    )
    return joined.withColumn("reason", reason).drop("_first", "_w_rank", "_w_file_name", "_w_line_no")
