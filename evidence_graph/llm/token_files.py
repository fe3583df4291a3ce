"""Document lengths in flat token files.

A flat file is one long row of token ids. Documents end at an end-of-document id, and no index
says where. Each block of a file is searched on its own in one vector operation. A document may
begin in one block and end in a later one, so the blocks are then stitched by a prefix scan:
the tokens and ends before a block, and the last end before it. The scan has two levels, runs
of blocks and blocks within a run, so that a large file is no single group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidence_graph.llm.common import saved

RUN = 1024


def token_blocks(spark: SparkSession, folder: str, token_bytes: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """(file, block, tokens) of the flat files in a folder; a file has up to 2 GB."""
    size = token_bytes * block_tokens
    files = spark.read.format("binaryFile").load(folder).filter("length > 0")
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size))
    return files.select(F.col("path").alias("file"), F.explode(numbers).alias("block"), "content").select(
        "file", "block", F.substring("content", (F.col("block") * size + 1).cast("int"), F.lit(size)).alias("tokens"))


def _ends(end_id: int, dtype: str):
    def ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            size, found = [], []
            for block in frame["tokens"]:
                tokens = np.frombuffer(block or b"", dtype)
                size.append(len(tokens))
                found.append(np.flatnonzero(tokens == end_id))
            yield pd.DataFrame({"file": frame["file"], "block": frame["block"], "size": size, "ends": found})
    return ends


def _scan(level: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add what lies before each row of a group: tokens, ends, and the place just after the last end."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    level = level.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return (level.withColumn("ended", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .withColumn("open", F.max(F.col("start") + F.col("last")).over(before)))


def document_lengths(blocks: DataFrame, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Every document of flat token files, from their blocks (file, block, tokens).

    Returns file, document (counted from 0), start (its first token's place in the file) and
    n_tokens, without the end id. Two ends in a row enclose an empty document. Tokens after the
    last end are a document too. Blocks are taken in the order of ``block`` and may differ in
    size; null or empty ones hold nothing.
    """
    found = saved(blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInPandas(
        _ends(end_id, dtype), "file string, block long, size long, ends array<long>"), "token-ends")
    # ``last`` is the place after a block's last end, counted from the block's start.
    small = found.select("file", F.floor(F.col("block") / RUN).alias("run"), "block", "size",
                         F.size("ends").cast("long").alias("n"), (F.get("ends", F.size("ends") - 1) + 1).alias("last"))
    inner = _scan(small, ["file", "run"], "block")
    runs = inner.groupBy("file", "run").agg(F.sum("size").alias("size"), F.sum("n").alias("n"),
                                            F.max(F.col("start") + F.col("last")).alias("last"))
    outer = _scan(runs, ["file"], "run").select("file", "run", F.col("start").alias("run_start"),
                                                F.col("ended").alias("run_ended"), F.col("open").alias("run_open"))
    placed = inner.join(outer, ["file", "run"]).select(
        "file", "block", (F.col("run_start") + F.col("start")).alias("start"), (F.col("run_ended") + F.col("ended")).alias("ended"),
        F.coalesce(F.col("run_start") + F.col("open"), F.col("run_open"), F.lit(0)).alias("open"))
    # Within a block, a document starts after the end before it; the first one where the last block left off.
    stops = F.transform("ends", lambda e, i: F.struct(
        (F.col("ended") + i).alias("document"),
        F.when(i == 0, F.col("open")).otherwise(F.col("start") + F.get("ends", i - 1) + 1).alias("start"),
        (F.col("start") + e).alias("stop")))
    whole = found.join(placed, ["file", "block"]).select("file", F.explode(stops).alias("d")).select("file", "d.*")
    rest = (_scan(runs, ["file"], "run").groupBy("file").agg(
        F.sum("n").alias("document"), F.coalesce(F.max(F.col("start") + F.col("last")), F.lit(0)).alias("start"),
        F.sum("size").alias("stop")).filter("stop > start"))
    return whole.unionByName(rest).select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"))
