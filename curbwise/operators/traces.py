"""What the detections of one vehicle say together: stays in one place, and trips that nobody can drive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwise.functions.geo import haversine_m


def parking_stays(scored: DataFrame, gap_hours: float = 12.0) -> DataFrame:
    """Detections of a vehicle in one cell, joined as long as each comes at most ``gap_hours`` after the one before.

    A stay counts once with its highest score; what its further detections
    add is ``repeated_cis``. Rows without a vehicle number are left out.
    """
    keys = ["vehicle_number", "cluster_id"]
    # Detections at the same instant are added up first: what a window sorts is bounded by time, not by rows.
    instants = scored.where("vehicle_number IS NOT NULL").groupBy(*keys, "created_ts")
    instants = instants.agg(F.count("*").alias("n"), F.sum("cis_h").alias("sum_h"), F.max("cis_h").alias("max_h"))
    in_order = Window.partitionBy(*keys).orderBy("created_ts")
    gap = F.unix_micros("created_ts") - F.unix_micros(F.lag("created_ts").over(in_order))
    starts = F.when(gap <= int(gap_hours * 3_600_000_000), 0).otherwise(1)
    numbered = instants.withColumn("starts", starts).withColumn("stay", F.sum("starts").over(in_order))
    return (
        numbered.groupBy(*keys, "stay")
        .agg(F.min("created_ts").alias("stay_start"), F.max("created_ts").alias("stay_end"), F.sum("n").alias("n_violations"), F.sum("sum_h").alias("sum_h"), F.max("max_h").alias("max_h"))
        .select(*keys, "stay_start", "stay_end", "n_violations", (F.col("max_h") / 100.0).alias("stay_cis"), ((F.col("sum_h") - F.col("max_h")) / 100.0).alias("repeated_cis"))
    )


def impossible_trips(clean: DataFrame, max_kmh: float = 120.0, slack_m: float = 150.0) -> DataFrame:
    """Consecutive detections of one vehicle number that are too far apart for the time between them.

    They point to misread or copied plates. ``slack_m`` allows for inexact positions.
    """
    in_order = Window.partitionBy("vehicle_number").orderBy("created_ts", "row_id")
    before = {name: F.lag(name).over(in_order) for name in ("row_id", "latitude", "longitude", "created_ts")}
    trips = clean.where("vehicle_number IS NOT NULL").select(
        "vehicle_number",
        before["row_id"].alias("from_row_id"),
        F.col("row_id").alias("to_row_id"),
        haversine_m(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude")).alias("meters"),
        (F.unix_seconds("created_ts") - F.unix_seconds(before["created_ts"])).alias("seconds"),
    )
    return trips.where(F.col("from_row_id").isNotNull() & (F.col("meters") > slack_m + F.col("seconds") * max_kmh / 3.6))
