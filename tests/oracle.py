"""Run a SQL statement in DuckDB over the input tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from timepay.sources.tables import SCHEMAS, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, root: str, sql: str) -> tuple[list, list]:
    """(rows only in Spark, rows only in DuckDB), both normalised; empty lists mean equal."""
    cols, rows = duckdb_rows(root, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    a = normalise(spark_df.collect())
    b = normalise(rows)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())
