"""Sinks: JSON records, single JSON documents and Parquet tables.

Nulls are written as ``null`` (never dropped, never NaN). Every writer
returns the written data read back with the frame's own schema, so a caller
continues from the stored result instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_records(df: DataFrame, path: str) -> DataFrame:
    """JSON Lines, one object per row, null fields kept."""
    df.write.option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_document(df: DataFrame, path: str) -> DataFrame:
    """One JSON document: the frame must have at most one row."""
    df.coalesce(1).write.option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
