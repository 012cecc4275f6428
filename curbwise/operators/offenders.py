"""Repeat-offender analytics over vehicles.

Vehicle counts grow with the data, so nothing here sorts all vehicles in one
task. Concentration shares are read off a histogram of per-vehicle totals
(distinct totals stay few because scores are whole hundredths), and the first
places of a vehicle are picked with a salted two-stage top-k, so a fleet
vehicle with millions of rows never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwise.operators.zones import round_half_even

# Number of salt buckets used to split one vehicle's distinct places.
PLACE_SALT_BUCKETS = 32


def offender_stats(scored: DataFrame, k: int = 5, salt_buckets: int = PLACE_SALT_BUCKETS) -> DataFrame:
    """Per vehicle: rows, total CIS and its first ``k`` distinct locations by row_id.

    A null location is one value and is listed as null.
    """
    rows = scored.where(F.col("vehicle_number").isNotNull())
    per_place = rows.groupBy("vehicle_number", "location").agg(
        F.min("row_id").alias("first_row"),
        F.count(F.lit(1)).alias("n"),
        F.sum("cis_h").alias("s"),
    )
    salt = F.pmod(F.xxhash64("location"), F.lit(salt_buckets))
    w = Window.partitionBy("vehicle_number", salt).orderBy("first_row")
    ranked = per_place.withColumn("r", F.row_number().over(w))
    keep = F.when(F.col("r") <= k, F.struct("first_row", "location"))
    agg = ranked.groupBy("vehicle_number").agg(
        F.sum("n").alias("n_violations"),
        F.sum("s").alias("sum_h"),
        F.slice(F.array_sort(F.collect_list(keep)), 1, k).alias("firsts"),
    )
    return agg.select(
        "vehicle_number",
        "n_violations",
        (F.col("sum_h") / F.lit(100.0)).alias("total_cis"),
        F.transform("firsts", lambda x: x["location"]).alias("zones_hit"),
        "sum_h",
    )


def vehicle_totals(scored: DataFrame) -> DataFrame:
    """Rows and total CIS (hundredths) per vehicle: all that the shares need."""
    rows = scored.where(F.col("vehicle_number").isNotNull()).groupBy("vehicle_number")
    return rows.agg(F.count(F.lit(1)).alias("n_violations"), F.sum("cis_h").alias("sum_h"))


def leading_offenders(scored: DataFrame, k: int = 20, min_rows: int = 3) -> DataFrame:
    """:func:`top_offenders` from the scored rows: picks the vehicles first, then collects places for these alone."""
    totals = vehicle_totals(scored).where(F.col("n_violations") >= min_rows)
    head = totals.orderBy(F.col("sum_h").desc(), "vehicle_number").limit(k).select("vehicle_number")
    return top_offenders(offender_stats(scored.join(F.broadcast(head), "vehicle_number", "left_semi")), k, min_rows)


def chronic_share(offenders: DataFrame, min_rows: int = 3) -> DataFrame:
    """Vehicles with at least ``min_rows`` rows: count and shares of vehicles and of CIS."""
    chronic = F.col("n_violations") >= min_rows
    agg = offenders.agg(
        F.count_if(chronic).alias("chronic_count"),
        F.count(F.lit(1)).alias("total_unique_vehicles"),
        F.sum(F.when(chronic, F.col("sum_h")).otherwise(F.lit(0))).alias("chronic_h"),
        F.sum("sum_h").alias("all_h"),
    )
    v = F.col("total_unique_vehicles")
    return agg.select(
        "chronic_count",
        F.when(v > 0, round_half_even(F.lit(100.0) * F.col("chronic_count") / v)).alias("chronic_population_share_pct"),
        F.when(v > 0, round_half_even(F.lit(100.0) * F.try_divide(F.col("chronic_h"), F.col("all_h")))).alias(
            "chronic_cis_share_pct"
        ),
        "total_unique_vehicles",
    )


def total_histogram(offenders: DataFrame) -> DataFrame:
    """Vehicles per distinct total (hundredths), largest first, with cumulative
    vehicles (cum_c) and hundredths (cum_s) over larger-or-equal totals, and
    the overall vehicle count V and total S on every row.

    The histogram has one row per distinct total, which stays small however
    many vehicles there are, so its ordered window runs in one task.
    """
    hist = offenders.groupBy(F.col("sum_h").alias("t")).agg(F.count(F.lit(1)).alias("c"))
    run = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return (
        hist.withColumn("cum_c", F.sum("c").over(run))
        .withColumn("cum_s", F.sum(F.col("t") * F.col("c")).over(run))
        .withColumn("V", F.sum("c").over(whole))
        .withColumn("S", F.sum(F.col("t") * F.col("c")).over(whole))
    )


def _share_points(offenders: DataFrame, pcts: Sequence[int]) -> DataFrame:
    """One row per pct: n_top and the exact share of the n_top largest totals.

    For each pct the bucket holding the n_top-th vehicle is the first with
    cum_c >= n_top; the top sum is that bucket's cum_s minus the vehicles of
    the bucket beyond the cut, so ties at the cut do not change the sum.
    """
    hist = total_histogram(offenders)
    n_top = {p: F.floor(F.col("V") * F.lit(p) / F.lit(100)).cast("long") for p in pcts}
    agg = hist.agg(
        F.first("V").alias("V"),
        F.first("S").alias("S"),
        *[
            F.min(F.when(F.col("cum_c") >= n_top[p], F.struct("cum_c", "cum_s", "t", n_top[p].alias("n")))).alias(
                f"p{p}"
            )
            for p in pcts
        ],
    )
    points = F.array(
        *[
            F.struct(
                F.lit(p).alias("pct"),
                F.floor(F.coalesce(F.col("V"), F.lit(0)) * F.lit(p) / F.lit(100)).cast("long").alias("n_top"),
                (F.col(f"p{p}.cum_s") - (F.col(f"p{p}.cum_c") - F.col(f"p{p}.n")) * F.col(f"p{p}.t")).alias("top_h"),
            )
            for p in pcts
        ]
    )
    rows = agg.select("S", F.explode(points).alias("x")).select("S", "x.*")
    share = F.when(F.col("n_top") > 0, round_half_even(F.lit(100.0) * F.try_divide(F.col("top_h"), F.col("S"))))
    return rows.select(
        F.col("pct").cast("int").alias("pct"), "n_top", F.coalesce(share, F.lit(0.0)).alias("cis_share")
    )


def top_share(offenders: DataFrame, pcts: Sequence[int] = (1, 5, 10, 20)) -> DataFrame:
    """Share of total CIS held by the top pct % of vehicles; n_top = floor(V·pct/100)."""
    return _share_points(offenders, pcts)


def lorenz_curve(offenders: DataFrame) -> DataFrame:
    """Concentration curve points at 0, 1, 5, 10, 20, 50 and 100 % of vehicles."""
    pts = _share_points(offenders, (1, 5, 10, 20, 50)).select(F.col("pct").alias("x"), F.col("cis_share").alias("y"))
    ends = pts.agg(
        F.array(
            F.struct(F.lit(0).alias("x"), F.lit(0.0).alias("y")),
            F.struct(F.lit(100).alias("x"), F.lit(100.0).alias("y")),
        ).alias("e")
    ).select(F.inline("e"))
    return ends.unionByName(pts)


def top_offenders(offenders: DataFrame, k: int = 20, min_rows: int = 3) -> DataFrame:
    """The ``k`` chronic vehicles with the largest total CIS (ties by number)."""
    order = [F.col("sum_h").desc(), F.col("vehicle_number").asc()]
    head = offenders.where(F.col("n_violations") >= min_rows).orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "vehicle_number",
        "n_violations",
        "total_cis",
        "zones_hit",
    )


def approx_top_share(offenders: DataFrame, pcts: Sequence[int] = (1, 5, 10, 20), accuracy: int = 10000) -> DataFrame:
    """Top-percent shares from approximate quantiles of vehicle totals.

    Pass one finds the total at each cut with ``percentile_approx`` (rank
    error about 1/accuracy of the vehicles); only those few cut values reach
    the driver. Pass two sums the totals above each cut and fills the rest of
    n_top with the cut value. n_top is exact.
    """
    fr = [1.0 - p / 100.0 for p in pcts]
    head = offenders.agg(
        F.count(F.lit(1)).alias("V"), F.percentile_approx("sum_h", fr, accuracy).alias("q")
    ).first()
    v = head["V"]
    cuts = list(head["q"]) if head["q"] is not None else [0] * len(pcts)
    agg = offenders.agg(
        F.sum("sum_h").alias("S"),
        *[F.count_if(F.col("sum_h") > F.lit(c)).alias(f"c{i}") for i, c in enumerate(cuts)],
        *[F.coalesce(F.sum(F.when(F.col("sum_h") > F.lit(c), F.col("sum_h"))), F.lit(0)).alias(f"s{i}") for i, c in enumerate(cuts)],
    )
    points = []
    for i, (p, c) in enumerate(zip(pcts, cuts)):
        n = (v * p) // 100
        top_h = F.col(f"s{i}") + (F.lit(n) - F.least(F.col(f"c{i}"), F.lit(n))) * F.lit(c) - F.greatest(
            F.col(f"c{i}") - F.lit(n), F.lit(0)
        ) * F.lit(c)
        share = F.lit(0.0) if n == 0 else round_half_even(F.lit(100.0) * F.try_divide(top_h, F.col("S")))
        points.append(F.struct(F.lit(p).alias("pct"), F.lit(n).cast("long").alias("n_top"), share.alias("cis_share")))
    return agg.select(F.inline(F.array(*points))).select(
        F.col("pct").cast("int").alias("pct"), "n_top", F.coalesce(F.col("cis_share"), F.lit(0.0)).alias("cis_share")
    )


def station_chronic_offenders(scored: DataFrame, k: int = 10, min_rows: int = 3, salt_buckets: int = PLACE_SALT_BUCKETS) -> DataFrame:
    """Per police station, its ``k`` chronic vehicles (at least ``min_rows``
    scored rows at that station) with the largest total CIS, ties by number.

    Vehicles of a station are first cut to k per salt bucket, so a station
    with a large share of all rows never ranks all its vehicles in one task.
    """
    per = (
        scored.where(F.col("police_station").isNotNull() & F.col("vehicle_number").isNotNull())
        .groupBy("police_station", "vehicle_number")
        .agg(F.count(F.lit(1)).alias("n_violations"), F.sum("cis_h").alias("sum_h"))
        .where(F.col("n_violations") >= min_rows)
    )
    order = [F.col("sum_h").desc(), F.col("vehicle_number").asc()]
    salt = F.pmod(F.xxhash64("vehicle_number"), F.lit(salt_buckets))
    pre = per.withColumn("r", F.row_number().over(Window.partitionBy("police_station", salt).orderBy(*order))).where(
        F.col("r") <= k
    )
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("police_station").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "police_station",
        F.col("rank").cast("int").alias("rank"),
        "vehicle_number",
        "n_violations",
        (F.col("sum_h") / F.lit(100.0)).alias("total_cis"),
    )
