"""Structured Streaming forms of the feed, graph and question-answering jobs.

Landed tables are read as file streams. Every query keeps its progress in a checkpoint
folder under the session's shared folder (or one given), so a stopped query restarts from
saved progress, and every sink is idempotent per micro-batch.

The feed and graph streams keep no state between batches. Each batch is reduced by itself and
written once, to a folder of its own; the current table is what these folders give together. So a
batch costs the same however much came before it, and late or repeated lines need no special care:

* :func:`stream_landing_counts` — the landed line numbers per file and landing hour as bitmaps,
  which merge without counting a line twice.
* :func:`stream_unified_triplets` — the first candidate line per unified key. A late file of an
  older release comes earlier in file order and so replaces earlier winners.
* :func:`stream_graph_merge` — insertions into a graph, nodes before edges; of equal keys the
  first arrival counts, and keys of the graph as it was are never changed.
* :func:`stream_answer_questions` — questions and completions are landed as they arrive; a
  question waits until it has a completion and is then answered once. Answers are appended to
  a store keyed by question, so a restart never calls the model again for an answered question.

The ``stream_*`` functions run a query until the input available now is consumed and
return the resulting table as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.functions.evidence import node_key
from evidence_graph.operators import graph as G
from evidence_graph.operators import qa as Q
from evidence_graph.operators.dedup import keep_first
from evidence_graph.operators.triplets import ANNOTATORS, TRIPLET_COLUMNS, candidates
from evidence_graph.operators.unify import unify
from evidence_graph.plans.inputs import loaded_graph
from evidence_graph.plans.load import ARRIVAL_ORDER, LayeredGraph
from evidence_graph.session import committed, has_data_files, run_dir
from evidence_graph.sources.feeds import FEEDS, Feed, is_data_line, line_blocks, parse_csv_lines

# Input files that one micro-batch takes from a table, in bytes.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """A landed table read as a file stream, with the schema of its current files.

    Batches are cut by size, so that a backlog of many small files does not become as many batches.
    """
    path = os.path.join(tables_dir, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    # A one-character class makes the path a pattern, which the file stream source accepts
    # for a single file as well as for a folder of files.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(pattern)


def _feed_stream(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    df = read_stream(spark, tables_dir, feed.table)
    return parse_csv_lines(df, feed.columns) if feed.lands_as_lines else df


def candidate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate triplet lines of all three feeds as one stream (row-level rules only)."""
    out = None
    for feed in FEEDS:
        c = candidates(ANNOTATORS[feed.source](_feed_stream(spark, tables_dir, feed)))
        c = c.select(*TRIPLET_COLUMNS, "source_rank", "ingested_at")
        out = c if out is None else out.unionByName(c)
    return out


def write_batch_once(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<table>/batch_id=<id>``, at most once.

    A batch replayed after a restart finds its folder already committed and writes nothing;
    a folder left uncommitted by a failed attempt holds no visible files, so the retry adds
    them. Nothing is ever deleted.
    """
    target = os.path.join(table, f"batch_id={batch_id}")
    if committed(batch.sparkSession, target):
        return
    batch.write.mode("append").parquet(target)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- landing counts ----------------------------------------------------------------------

def landed_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data lines of all three feeds as one stream, each with its file and landing hour."""
    out = None
    for feed in FEEDS:
        df = read_stream(spark, tables_dir, feed.table)
        data = is_data_line("line") if feed.lands_as_lines else F.lit(True)
        s = df.filter(data).select(F.lit(feed.source).alias("source"), "file_name", F.date_trunc("hour", "ingested_at").alias("hour"), "line_no")
        out = s if out is None else out.unionByName(s)
    return out


def stream_landing_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct data lines per (source, landing hour)."""
    work = work_dir or run_dir(spark, "landing-counts")
    table = os.path.join(work, "lines")

    def append_lines(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(line_blocks(batch, "source", "hour"), table, batch_id)

    _run(landed_lines_stream(spark, tables_dir).writeStream.foreachBatch(append_lines), os.path.join(work, "checkpoint"))
    blocks = spark.read.parquet(table).groupBy("source", "hour", "file_name", "block").agg(F.bitmap_or_agg("lines").alias("lines"))
    return blocks.groupBy("source", "hour").agg(F.sum(F.bitmap_count("lines")).cast("bigint").alias("lines"))


# --- unified triplets --------------------------------------------------------------------

def stream_unified_triplets(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_dir(spark, "unified")
    table = os.path.join(work, "winners")

    def append_winners(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(unify(batch.drop("ingested_at")), table, batch_id)

    _run(candidate_stream(spark, tables_dir).writeStream.foreachBatch(append_winners), os.path.join(work, "checkpoint"))
    return unify(spark.read.parquet(table)).select(*TRIPLET_COLUMNS)


# --- graph merge -------------------------------------------------------------------------

def merge_batch_into(store: LayeredGraph, batch: DataFrame, batch_id: int) -> None:
    """Insert one batch of candidate triplets: its nodes, then its edges.

    Within the batch the first arrival wins (landing time, feed precedence, file order).
    """
    endpoint_rows = batch.select(
        *ARRIVAL_ORDER,
        F.inline(F.array(
            F.struct(node_key("head_id", "head").alias("ontology_id"), F.col("head").alias("name"),
                     F.col("head_type").alias("node_type"), F.lit(0).alias("end")),
            F.struct(node_key("tail_id", "tail").alias("ontology_id"), F.col("tail").alias("name"),
                     F.col("tail_type").alias("node_type"), F.lit(1).alias("end")),
        )),
    )
    write_batch_once(keep_first(endpoint_rows, ["ontology_id"], ARRIVAL_ORDER + ["end"]), store.nodes_path, batch_id)
    edge_rows = batch.select(
        node_key("head_id", "head").alias("src"), node_key("tail_id", "tail").alias("dst"),
        "predicate", "source", "pubmed_ids", *ARRIVAL_ORDER,
    )
    write_batch_once(keep_first(edge_rows, G.EDGE_KEY, ARRIVAL_ORDER), store.edges_path, batch_id)


def stream_graph_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or run_dir(spark, "graph-merge")
    base_nodes = spark.read.parquet(os.path.join(tables_dir, "graph_nodes.parquet"))
    base_edges = spark.read.parquet(os.path.join(tables_dir, "graph_edges.parquet"))
    store = LayeredGraph(spark, os.path.join(work, "graph"), base_nodes, base_edges)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into(store, batch, batch_id)

    _run(candidate_stream(spark, tables_dir).writeStream.foreachBatch(merge), os.path.join(work, "checkpoint"))
    return store.edges()


# --- question answering ------------------------------------------------------------------

def stream_answer_questions(spark: SparkSession, tables_dir: str, model: Q.Model = Q.template_answer_model,
                            work_dir: str | None = None) -> DataFrame:
    """Land what has arrived, then answer every question that has a completion and no answer yet.

    A question whose completion is still to come is returned without query, results and answer;
    a later run over the same ``work_dir`` answers it.
    """
    work = work_dir or run_dir(spark, "answers-stream")
    answered = os.path.join(work, "answered")

    def landed(table: str) -> DataFrame:
        path = os.path.join(work, table)
        arriving = read_stream(spark, tables_dir, table)
        # An exactly-once file sink with its own checkpoint.
        _run(arriving.writeStream.format("parquet").option("path", path), os.path.join(work, f"checkpoint-{table}"))
        return spark.read.schema(arriving.schema).parquet(path)

    questions = landed("questions").select(F.col("question_id").cast("bigint").alias("question_id"), "question").dropDuplicates(["question_id"])
    completions = landed("completions")
    ready = questions.join(completions, "question_id", "left_semi")
    if has_data_files(spark, answered):
        ready = ready.join(spark.read.parquet(answered), "question_id", "left_anti")
    patterns = Q.extract_patterns(completions.join(ready, "question_id", "left_semi"))
    retrieved = Q.retrieve_evidence(patterns, *loaded_graph(spark, tables_dir))
    rows = Q.answer_questions(spark, ready, patterns, retrieved, model, os.path.join(work, "model-outputs"))
    rows.write.mode("append").parquet(answered)
    done = spark.read.parquet(answered).select("question_id", "question", "query", "results", "answer")
    waiting = questions.join(done, "question_id", "left_anti").select(
        "question_id", "question", F.lit(None).cast("string").alias("query"), F.array().cast(Q.RESULT_TYPE).alias("results"),
        F.lit(None).cast("string").alias("answer"))
    return done.unionByName(waiting)
