"""What enforcement does: places of chronic vehicles, effect of patrols, and review outcomes that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwise.config import DEFAULT, CityConfig
from curbwise.functions.labels import parse_labels
from curbwise.operators import cleaning as C


def chronic_vehicle_zones(scored: DataFrame, min_rows: int = DEFAULT.chronic_min_rows) -> DataFrame:
    """Per vehicle with at least ``min_rows`` scored rows, its cells by how often it was seen there."""
    cells = scored.where("vehicle_number IS NOT NULL").groupBy("vehicle_number", "cluster_id")
    cells = cells.agg(F.count("*").alias("n_violations"), F.sum("cis_h").alias("sum_h"))
    vehicle = Window.partitionBy("vehicle_number")
    rank = F.row_number().over(vehicle.orderBy(F.desc("n_violations"), "cluster_id"))
    return (
        cells.withColumn("all", F.sum("n_violations").over(vehicle))
        .withColumn("cell_rank", rank)
        .where(F.col("all") >= min_rows)
        .select("vehicle_number", "cluster_id", "cell_rank", "n_violations", (F.col("sum_h") / 100.0).alias("total_cis"))
    )


def enforcement_effect(scored: DataFrame, zones: DataFrame, patrols: DataFrame, days: int = 14) -> DataFrame:
    """Mean daily impact of a zone in the ``days`` before and after patrols start there, and the city's trend.

    Patrols start on a date with time spent in the zone and none in the
    ``days`` before. Starts too close to the first or last date of scored
    rows are left out.
    """
    visits = patrols.where("minutes_on_site > 0 AND date IS NOT NULL").select("cluster_id", "date").distinct()
    before = F.lag("date").over(Window.partitionBy("cluster_id").orderBy("date"))
    starts = visits.withColumn("last", before).where(F.col("last").isNull() | (F.date_diff("date", "last") > days))
    starts = starts.join(zones.select("cluster_id"), "cluster_id", "left_semi").select("cluster_id", F.col("date").alias("patrol_date"))

    daily = scored.groupBy("cluster_id", "date").agg(F.sum("cis_h").alias("zone_h"))
    city = daily.groupBy("date").agg(F.sum("zone_h").alias("city_h"))
    span = city.agg(F.min("date").alias("first"), F.max("date").alias("final"))
    starts = starts.join(span, (F.date_sub("patrol_date", days) >= F.col("first")) & (F.date_add("patrol_date", days) <= F.col("final")))
    around = starts.select("cluster_id", "patrol_date", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day")).where("day <> 0")
    around = around.withColumn("date", F.expr("date_add(patrol_date, day)")).join(daily, ["cluster_id", "date"], "left").join(city, "date", "left")
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    sums = around.groupBy("cluster_id", "patrol_date").agg(
        *[total(f"{of}_h", when).alias(f"{of}_{name}") for of in ("zone", "city") for name, when in (("before", F.col("day") < 0), ("after", F.col("day") > 0))]
    )
    ratio = lambda of: F.try_divide(F.col(f"{of}_after").cast("double"), F.col(f"{of}_before").cast("double"))
    mean = lambda name: F.col(name) / 100.0 / days
    return sums.select(
        "cluster_id",
        "patrol_date",
        mean("zone_before").alias("before_cis"),
        mean("zone_after").alias("after_cis"),
        ratio("zone").alias("change_ratio"),
        ratio("city").alias("city_ratio"),
    )


def enforcement_displacement(scored: DataFrame, starts: DataFrame, patrols: DataFrame, days: int = 14) -> DataFrame:
    """Whether impact that falls where patrols start turns up in the unpatrolled cells around.

    ``starts`` has cluster_id and patrol_date, as :func:`enforcement_effect`
    gives them. An adjacent cell counts unless it was patrolled within
    ``days`` of the start itself.
    """
    starts = starts.select("cluster_id", "patrol_date")
    side = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    place = lambda k: F.split("cluster_id", "_")[k].cast("long")
    around = starts.select("*", F.explode(side).alias("di")).select("*", F.explode(side).alias("dj")).where("di <> 0 OR dj <> 0")
    around = around.withColumn("cell", F.concat_ws("_", place(0) + F.col("di"), place(1) + F.col("dj"))).drop("di", "dj")
    visits = patrols.where("minutes_on_site > 0 AND date IS NOT NULL").select(F.col("cluster_id").alias("cell"), F.col("date").alias("visit")).distinct()
    visited = around.join(visits, "cell").where(F.abs(F.date_diff("visit", "patrol_date")) <= days)
    free = around.join(visited.select("cluster_id", "patrol_date", "cell").distinct(), ["cluster_id", "patrol_date", "cell"], "left_anti")

    daily = scored.groupBy(F.col("cluster_id").alias("cell"), "date").agg(F.sum("cis_h").alias("cis_h"))
    cells = free.withColumn("own", F.lit(False)).unionByName(starts.withColumn("cell", F.col("cluster_id")).withColumn("own", F.lit(True)))
    day = F.date_diff("date", "patrol_date")
    signed = F.when(day.between(1, days), F.col("cis_h")).when(day.between(-days, -1), -F.col("cis_h"))
    change = cells.join(daily, "cell", "left").groupBy("cluster_id", "patrol_date", "cell", "own").agg(F.coalesce(F.sum(signed), F.lit(0)).alias("change_h"))
    total = lambda own: F.coalesce(F.sum(F.when(F.col("own") == own, F.col("change_h"))), F.lit(0)) / 100.0
    return change.groupBy("cluster_id", "patrol_date").agg(
        F.count_if(~F.col("own")).cast("int").alias("n_cells"), total(True).alias("zone_change"), total(False).alias("around_change")
    )


def patrol_coverage(scored: DataFrame, zones: DataFrame, patrols: DataFrame) -> DataFrame:
    """Where patrols spend their time beside where impact arises, for every cell that has either.

    Lines that enter one visit twice count once; spaces around cell ids don't matter.
    """
    visits = patrols.where("cluster_id IS NOT NULL AND date IS NOT NULL AND minutes_on_site > 0")
    visits = visits.select(F.trim("cluster_id").alias("cluster_id"), "date", "vehicle", "minutes_on_site").distinct()
    time = visits.groupBy("cluster_id").agg(F.count("*").alias("n_visits"), F.sum("minutes_on_site").alias("patrol_minutes"), F.max("date").alias("last_visit"))
    impact = scored.groupBy("cluster_id").agg(F.sum("cis_h").alias("sum_h"))
    cells = impact.join(time, "cluster_id", "full").fillna(0, ["sum_h", "n_visits", "patrol_minutes"])
    totals = cells.agg(F.sum("sum_h").alias("all_h"), F.sum("patrol_minutes").alias("all_minutes"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return cells.join(zones.select("cluster_id", "priority_tier"), "cluster_id", "left").join(F.broadcast(totals)).select(
        "cluster_id",
        "priority_tier",
        (F.col("sum_h") / 100.0).alias("total_CIS"),
        "n_visits",
        "patrol_minutes",
        "last_visit",
        share("sum_h", "all_h").alias("cis_share"),
        share("patrol_minutes", "all_minutes").alias("minutes_share"),
    )


def reviewed_detections(ingested: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """First lines that are scored rows, or would be but for their status, with the last review outcome of their detection.

    Adds outcome (row_id, status; null without one) and change: ``add`` for
    a line that was rejected and later approved, ``remove`` for one that
    counts and was later rejected, else null.
    """
    status = F.col("validation_status")
    outcome = F.max(F.when(status.isin("approved", "rejected"), F.struct("row_id", status.alias("status"))))
    rows = (
        C.dedupe_events(ingested, outcome=outcome)
        .where(C.in_box(cfg))
        .withColumn("labels", parse_labels(F.col("violation_type")))
        .where(F.size("labels") > 0)
        .transform(C.with_time_features)
        .transform(lambda d: C.with_impact(d, cfg))
        .where(F.col("cis_h") > 0)
        .transform(lambda d: C.with_grid_cell(d, cfg))
        .withColumn("counts", C.valid_status(cfg))
    )
    said = F.col("outcome.status")
    change = F.when(status.isin("rejected", "duplicate") & (said == "approved"), "add").when(F.col("counts") & (said == "rejected"), "remove")
    return rows.withColumn("change", change)
