"""Comparison of a Spark job's rows with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

LANDED = (
    "markets", "feed_payloads", "properties", "bookings", "stay_nights", "room_type_stats",
    "segment_stats", "rate_edits", "survey_reports", "compset_reports",
)


def normalize(value):
    """A value in a form that both engines agree on: numbers to ten significant digits."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        return format(f, ".10g")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def duck_rows(sql: str, root: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def differences(spark_df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Rows found on one side only (as multisets), at most ``limit`` of each."""
    columns = spark_df.columns
    left = Counter(tuple(normalize(v) for v in r) for r in spark_df.collect())
    right = Counter(tuple(normalize(v) for v in r) for r in duck_rows(sql, root, columns))
    only_left = list((left - right).elements())
    only_right = list((right - left).elements())
    out = []
    if only_left or only_right:
        out.append(f"{sum(left.values())} spark rows, {sum(right.values())} sql rows; columns {columns}")
        out += [f"spark only: {r}" for r in sorted(only_left, key=str)[:limit]]
        out += [f"sql only:   {r}" for r in sorted(only_right, key=str)[:limit]]
    return out
