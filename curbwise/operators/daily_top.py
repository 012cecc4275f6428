"""The busiest vehicles of any period, from one small stored summary per date.

A summary holds the counts of a date's most frequent vehicles, with a bound on
what it leaves out; summaries add up (Misra and Gries, 1982; Anderson et al.,
2017). So a period costs a few summaries, not another pass over its rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vehicles that a summary can hold. Counts are exact up to as many, and else off by at most 0.006 % of the period's rows.
TRACKED = 49_000


def write_daily_summaries(scored: DataFrame, path: str) -> None:
    """One row per date with the summary of its vehicles."""
    known = scored.where("vehicle_number IS NOT NULL").groupBy("date")
    known.agg(F.expr(f"approx_top_k_accumulate(vehicle_number, {TRACKED})").alias("summary")).write.parquet(path)


def period_top_offenders(spark: SparkSession, path: str, first: date | None, last: date | None, k: int = 20) -> DataFrame:
    """(rank, vehicle_number, n_violations): the ``k`` most frequent vehicles from ``first`` to ``last``, read from the summaries alone."""
    days = spark.read.parquet(path).where(F.col("date").between(first, last))
    # Grouped, so that a task without summaries sends none: they can't be empty.
    top = days.groupBy(F.lit("period")).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("all"))
    found = top.select(F.inline(F.expr(f"approx_top_k_estimate(all, {k})"))).toDF("vehicle_number", "n_violations")
    rank = F.row_number().over(Window.orderBy(F.desc("n_violations"), "vehicle_number"))
    return found.select(rank.alias("rank"), "vehicle_number", F.col("n_violations").cast("long"))
