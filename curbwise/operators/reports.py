"""City-wide reports over the scored rows.

Every report covers all scored rows, not only qualifying zones. All sums are
taken over integer hundredths of CIS, so totals do not depend on how the
rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.config import TIME_BUCKETS
from curbwise.functions.times import time_bucket

HOURS = tuple(range(24))


def cis_total(col: str = "cis_h") -> Column:
    return (F.sum(col) / F.lit(100.0)).cast("double")


def score_distribution(clean_with_impact: DataFrame) -> DataFrame:
    """Counts of zero and positive scores; mean, median and max of the positive ones."""
    pos = F.col("cis_h") > 0
    cis = F.when(pos, F.col("cis_h") / F.lit(100.0))
    return clean_with_impact.agg(
        F.count_if(F.col("cis_h") == 0).alias("n_zero"),
        F.count_if(pos).alias("n_positive"),
        (F.sum(F.when(pos, F.col("cis_h"))) / F.lit(100.0) / F.count_if(pos)).alias("mean_cis"),
        F.median(cis).alias("median_cis"),
        F.max(cis).alias("max_cis"),
    )


def dataset_profile(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.min("date").alias("date_start"),
        F.max("date").alias("date_end"),
        F.count_distinct("police_station").alias("n_police_stations"),
    )


def hour_dow_heatmap(scored: DataFrame) -> DataFrame:
    """Sum of CIS by day of week (Monday 0) × hour; all 7 days and 24 hours present.

    The rows are reduced to at most 168 (day, hour) sums with a map-side
    combined aggregate; the matrix is then laid out from that tiny table.
    """
    cells = scored.groupBy("dow", "hour").agg(F.sum("cis_h").alias("s"))
    as_map = cells.agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("dow") * 24 + F.col("hour")).alias("k"), "s"))).alias("m")
    )
    days = as_map.select(F.explode(F.sequence(F.lit(0), F.lit(6))).alias("dow"), "m")
    return days.select(
        F.col("dow").cast("int").alias("dow"),
        *[
            (F.coalesce(F.try_element_at("m", F.col("dow") * 24 + h), F.lit(0)) / F.lit(100.0)).alias(f"h{h}")
            for h in HOURS
        ],
    )


def heatmap_document(heatmap: DataFrame) -> Column:
    """JSON text {dow: {hour: value}} of a heat matrix (aggregate over its 7 rows)."""
    inner = F.map_from_arrays(
        F.array(*[F.lit(str(h)) for h in HOURS]), F.array(*[F.col(f"h{h}") for h in HOURS])
    )
    return F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("dow").cast("string"), inner))))


def hourly_totals(scored: DataFrame) -> DataFrame:
    """CIS per hour straight from the scored rows, exact, with every hour present."""
    per = scored.groupBy("hour").agg(F.sum("cis_h").alias("s"))
    m = per.agg(F.map_from_entries(F.collect_list(F.struct("hour", "s"))).alias("m"))
    hours = m.select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "m")
    s = F.coalesce(F.try_element_at("m", F.col("hour")), F.lit(0))
    # Half-up rounding of hundredths: floor((s + 50) / 100).
    return hours.select(
        F.col("hour").cast("int").alias("hour"),
        F.floor((s + F.lit(50)) / F.lit(100)).cast("long").alias("total_cis"),
        ((F.col("hour") >= 21) | (F.col("hour") < 8)).alias("is_night"),
    )


def station_summary(scored: DataFrame) -> DataFrame:
    """Per station: rows, total CIS, distinct cells touched; by CIS descending."""
    return (
        scored.where(F.col("police_station").isNotNull())
        .groupBy("police_station")
        .agg(
            F.count(F.lit(1)).alias("total_violations"),
            F.sum("cis_h").alias("sum_h"),
            F.count_distinct("cluster_id").alias("n_hotspot_zones"),
        )
        .select(
            "police_station",
            "total_violations",
            (F.col("sum_h") / F.lit(100.0)).alias("total_CIS"),
            "n_hotspot_zones",
            "sum_h",
        )
        .orderBy(F.col("sum_h").desc(), F.col("police_station").asc())
        .drop("sum_h")
    )


def violation_breakdown(scored: DataFrame) -> DataFrame:
    """Occurrences of each label among scored rows (every occurrence counts)."""
    return (
        scored.select(F.explode("labels").alias("violation_type"))
        .groupBy("violation_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("violation_type").asc())
    )


def vehicle_breakdown(scored: DataFrame) -> DataFrame:
    return (
        scored.where(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("vehicle_type").asc())
    )


def daily_trend(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per date (and ``by`` keys): total CIS and rows; no gap filling."""
    return scored.groupBy(*by, "date").agg(
        cis_total().alias("total_CIS"), F.count(F.lit(1)).alias("violation_count")
    )


def time_bucket_profile(scored: DataFrame) -> DataFrame:
    """Rows and CIS per named part of the day, all five present."""
    per = scored.groupBy(time_bucket(F.col("hour")).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cis_h").alias("s")
    )
    m = per.agg(F.map_from_entries(F.collect_list(F.struct("b", F.struct("n", "s")))).alias("m"))
    names = F.array(*[F.lit(name) for name, _, _ in TIME_BUCKETS])
    rows = m.select(F.explode(names).alias("time_bucket"), "m")
    v = F.try_element_at("m", F.col("time_bucket"))
    return rows.select(
        "time_bucket",
        F.coalesce(v["n"], F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce(v["s"], F.lit(0)) / F.lit(100.0)).alias("total_cis"),
    )


def top_n(report: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered by ``rank``.

    The limit runs before the numbering, so Spark keeps only ``n`` rows per
    task (TakeOrderedAndProject) instead of sorting the whole report.
    """
    head = report.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *report.columns)


def top_labels(breakdown: DataFrame, n: int = 8) -> DataFrame:
    return top_n(breakdown, n, [F.col("count").desc(), F.col("violation_type").asc()])


def top_stations(summary: DataFrame, n: int = 10) -> DataFrame:
    out = top_n(summary, n, [F.col("total_CIS").desc(), F.col("police_station").asc()])
    return out.select(
        "rank",
        "police_station",
        "total_violations",
        F.floor(F.col("total_CIS") + F.lit(0.5)).cast("long").alias("total_cis_rounded"),
    )


def top_with_rest(breakdown: DataFrame, n: int = 7, rest_label: str = "Others") -> DataFrame:
    """The ``n`` most common vehicle types plus one row summing all the others."""
    w = Window.orderBy(F.col("count").desc(), F.col("vehicle_type").asc())
    ranked = breakdown.withColumn("rank", F.row_number().over(w).cast("int"))
    head = ranked.where(F.col("rank") <= n).select("rank", "vehicle_type", "count")
    rest = ranked.agg(F.coalesce(F.sum(F.when(F.col("rank") > n, F.col("count"))), F.lit(0)).cast("long").alias("count"))
    rest = rest.select(F.lit(n + 1).cast("int").alias("rank"), F.lit(rest_label).alias("vehicle_type"), "count")
    return head.unionByName(rest)


def deterrence_scenarios(top: DataFrame, rates: Sequence[int] = tuple(range(20, 81))) -> DataFrame:
    """Impact avoided if the given share of violations in the top zones is deterred."""
    base = top.agg(F.coalesce(F.sum("total_CIS"), F.lit(0.0)).cast("double").alias("baseline_cis"))
    rows = base.select(F.explode(F.array(*[F.lit(r) for r in rates])).alias("rate"), "baseline_cis")
    return rows.select(
        F.col("rate").cast("int").alias("rate"),
        "baseline_cis",
        F.floor(F.col("baseline_cis") * F.col("rate") / F.lit(100.0) + F.lit(0.5)).cast("long").alias("reduced_cis"),
    )


def zone_week_trend(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Weekly impact of each qualifying zone and its change from the week before.

    Weeks start on Monday (UTC dates). prev_week_CIS is the zone's total in
    the calendar week immediately before (0 if it had no rows then);
    change_pct is 100 × (this − previous) / previous, null when the previous
    week had none. Only weeks with rows are listed.
    """
    from curbwise.operators.joins import checked_broadcast

    keep = checked_broadcast(zones.select("cluster_id"))
    weekly = (
        scored.join(keep, "cluster_id", "left_semi")
        .withColumn("week_start", F.date_sub(F.col("date"), F.col("dow")))
        .groupBy("cluster_id", "week_start")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("cis_h").alias("s"))
    )
    prev = weekly.select(
        "cluster_id", F.date_add(F.col("week_start"), 7).alias("week_start"), F.col("s").alias("prev_s")
    )
    out = weekly.join(prev, ["cluster_id", "week_start"], "left")
    prev_s = F.coalesce(F.col("prev_s"), F.lit(0))
    return out.select(
        "cluster_id",
        "week_start",
        "n_rows",
        (F.col("s") / F.lit(100.0)).alias("total_CIS"),
        (prev_s / F.lit(100.0)).alias("prev_week_CIS"),
        F.when(prev_s > 0, F.lit(100.0) * (F.col("s") - prev_s) / prev_s).alias("change_pct"),
    )
