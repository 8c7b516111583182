"""Compare a job's DataFrame with a SQL statement run by DuckDB over the same Parquet tables.

Rows are compared as multisets after normalising values (decimals to exact text,
dates and timestamps to ISO text, floats rounded), so the check is independent of
row order and of how each engine spells its types.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

from pyspark.sql import DataFrame

from tallybook.schema import TABLE_NAMES


def _norm(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v, "f").rstrip("0").rstrip(".")
    if isinstance(v, float):
        return round(v, float_places)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_places) for x in v)
    return v


def duckdb_rows(sql: str, source_dir: str, tables=TABLE_NAMES) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(rows: list[tuple], float_places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_places) for v in r) for r in rows)


def differences(df: DataFrame, sql: str, source_dir: str, float_places: int = 6) -> dict:
    """Column and row differences between the job and the statement; empty when they agree."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, source_dir)
    out = {}
    if s_cols != d_cols:
        out["columns"] = (s_cols, d_cols)
    a, b = multiset(s_rows, float_places), multiset(d_rows, float_places)
    if a != b:
        out["only_job"] = list((a - b).items())[:5]
        out["only_sql"] = list((b - a).items())[:5]
        out["counts"] = (sum(a.values()), sum(b.values()))
    return out
