"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes as Spark estimates them, that is marked for broadcast.
BROADCAST_MAX_BYTES = 64 << 20


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast if Spark's estimate of its size allows it.

    The estimate is an upper bound that costs no run. A side without the mark
    is left to adaptive execution, which knows its true size.
    """
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if estimate <= max_bytes else df
