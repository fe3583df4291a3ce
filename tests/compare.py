"""Compare a DataFrame with the result of reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLES = (
    "chem_disease_rows", "exposure_rows", "pheno_lines", "graph_nodes", "graph_edges", "questions",
    "completions",
)


def duckdb_connection(tables_dir: str):
    """A DuckDB connection with each input table of the folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(v):
    """A hashable, order-stable form of a result value."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in records)


def compare(df, con, sql: str) -> tuple[Counter, Counter]:
    """Rows only in the DataFrame, and rows only in the SQL result (as multisets)."""
    mine = rows_of(df.collect())
    theirs = rows_of(con.execute(sql).fetchall())
    return mine - theirs, theirs - mine
