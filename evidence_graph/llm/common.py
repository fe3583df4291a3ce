"""Small helpers shared by the text operators: tables, words, and intermediate results."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidence_graph.session import run_dir

# ASCII white space; words are the runs of anything else.
SPACE = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = " \t\n\x0b\f\r"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage: later steps read the files, and a lost executor does not send the
    job back to its beginning.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of a non-null text."""
    body = F.btrim(text, F.lit(_SPACE_CHARS))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SPACE))



def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it.

    A column of an earlier select would be computed once too, but a filter on its result would
    copy its definition to every place that names it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def small_side(df: DataFrame, name: str, rows: int = 1_000_000) -> DataFrame:
    """Save ``df`` and mark it for broadcast if it has at most ``rows`` rows.

    For narrow tables of ids and numbers. A larger table joins by shuffle.
    """
    df = saved(df, name)
    return F.broadcast(df) if df.count() <= rows else df
