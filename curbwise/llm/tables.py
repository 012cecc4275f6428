"""Helpers that the corpus operators share: stored intermediate tables and distributed running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwise.session import new_output_dir

# A word is a run of characters other than the space and the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: what follows survives lost executors without computing
    ``df`` again, and several uses of it share one computation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null: the places where a word ends."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: list[str], order: str, value: str, out: str, bits: int = 12) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's rows before this one, in the order of the long ``order``.

    No group is gathered in one task. ``order`` should be a hash, so that its
    highest ``bits`` bits cut each group into even slices: a slice is summed
    on its own and starts from the total of the slices before it. Rows with
    equal ``order`` are told apart by the column ``tie``.
    """
    cut = df.withColumn("_slice", F.shiftright(F.col(order), 64 - bits))
    keys = [*group, "_slice"]
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys).orderBy(order, "tie").rowsBetween(Window.unboundedPreceding, -1)
    summed = cut.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (
        summed.join(starts, keys)
        .withColumn(out, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_slice", "_start", "_within")
    )
