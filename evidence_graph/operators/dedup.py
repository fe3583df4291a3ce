"""Keep-first deduplication: one row per key, the earliest by a total order.

``row_number() == 1`` over a key-partitioned window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a key repeated on many
rows (a relation listed on thousands of lines) is cut to one row per map task before it is
exchanged. Unlike ``dropDuplicates``, whose survivor is arbitrary, the survivor here is the
first row in the given order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str | Column], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per ``key`` in ``order``; null key values compare equal."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter("_keep_rank = 1").drop("_keep_rank")


def top_n(df: DataFrame, key: Sequence[str | Column], order: Sequence[str | Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key in ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
