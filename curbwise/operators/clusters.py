"""Cells whose surroundings are busier than a random spread of impact would explain."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


@F.pandas_udf(DoubleType())
def upper_tail(z: pd.Series) -> pd.Series:
    """Probability that a standard normal value is at least ``z``; 1 for null."""
    return z.map(lambda x: 1.0 if math.isnan(x) else 0.5 * math.erfc(x / math.sqrt(2))).astype(float)


def significant_hotspots(cells: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Tests every cell's neighbourhood (Getis and Ord's statistic on ranks) and bounds the share of false finds.

    ``cells`` has cluster_id and total_CIS. Ranks instead of sums keep single
    extreme cells from deciding alone. Which cells are significant follows
    Benjamini and Hochberg (1995). The cells of a city are bounded, so ranking
    them is a single sorted window.
    """
    place = lambda part: F.split("cluster_id", "_")[part].cast("long")
    same = Window.partitionBy("total_CIS")
    # Tied cells share the mean of the places they take.
    ranked = cells.select("cluster_id", "total_CIS", place(0).alias("i"), place(1).alias("j"), F.row_number().over(Window.orderBy("total_CIS")).alias("at"))
    ranked = ranked.withColumn("r", F.avg("at").over(same))
    n, mean, spread = ranked.agg(F.count("*"), F.avg("r"), F.stddev_pop("r")).first()
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    spots = ranked.select("r", "i", "j", F.explode(around).alias("di")).select("r", (F.col("i") + F.col("di")).alias("i"), "j", F.explode(around).alias("dj"))
    sums = spots.groupBy("i", (F.col("j") + F.col("dj")).alias("j")).agg(F.count("*").cast("int").alias("n_cells"), F.sum("r").alias("s"))
    w = F.col("n_cells")
    divisor = F.lit(spread or 0.0) * F.sqrt((n * w - w * w) / F.lit(max(1.0, n - 1.0)))
    z = F.when(divisor > 0, (F.col("s") - w * (mean or 0.0)) / divisor)
    tested = ranked.join(sums, ["i", "j"]).withColumn("z_score", z).withColumn("p", upper_tail("z_score"))
    place_of_p = F.row_number().over(Window.orderBy("p"))
    passed = tested.withColumn("k", place_of_p).withColumn("k", F.when(F.col("p") <= false_share * F.col("k") / n, F.col("k")))
    limit = F.coalesce(F.max("k").over(Window.partitionBy()), F.lit(0))
    is_significant = (limit > 0) & (F.col("p") <= false_share * limit / n)
    return passed.select("cluster_id", "total_CIS", "n_cells", "z_score", is_significant.alias("is_significant"))
