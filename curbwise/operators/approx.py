"""Approximate statistics for very large inputs.

Distinct vehicles use HyperLogLog sketches (``hll_sketch_agg``): a sketch is
a few kilobytes whatever the cardinality, partial sketches merge map-side,
and stored sketches can be merged later (for example, daily sketches into
monthly ones) without rereading rows. Quantiles use Spark's
``percentile_approx``, which returns values that occur in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size: 2^14 registers, about 0.8 % standard error, so a 5 % bound
# holds with a wide margin across many groups.
HLL_LG_CONFIG_K = 14


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, lg_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Exact row count and estimated distinct non-null ``col`` per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg(col, lg_k).alias("sketch"),
    ).select(*keys, "n_rows", F.hll_sketch_estimate("sketch").alias("approx_unique_vehicles"))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """One row per q: a value of ``col`` whose rank is within about N/accuracy
    of q·N, and the exact row count N."""
    agg = df.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"), F.count(F.lit(1)).alias("n_rows"))
    pts = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.inline(pts), "n_rows").select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"), "n_rows"
    )
