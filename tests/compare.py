"""Runs expected-result SQL in DuckDB and compares it with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("violations", "road_nodes", "road_edges")


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "__int__") and not isinstance(v, str):
        return int(v)
    return v


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(rows, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, data_dir: str, places: int = 6):
    cols, rows = duck(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a = rows_of_spark(spark_df, places)
    b = rows_of_duck(rows, places)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
