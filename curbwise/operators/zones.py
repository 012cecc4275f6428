"""Grid zones: per-cell statistics, modal labels, priority index and tiers.

Cells are bounded by the city's area (a few hundred thousand at most), not by
the number of detections, so the final ranking may run as one window over
all qualifying zones. Everything before it is a keyed aggregate that Spark
combines map-side, so a cell holding a third of all rows costs one partial
row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.config import DEFAULT, LOWEST_TIER, PRIORITY_TIERS, CityConfig
from curbwise.functions.grid import cell_centre

ZONE_STATS_COLUMNS = (
    "cluster_id",
    "total_violations",
    "total_CIS",
    "mean_CIS",
    "max_CIS",
    "centroid_lat",
    "centroid_lon",
    "n_days_active",
    "n_unique_vehicles",
    "violations_per_active_day",
)

HOTSPOT_COLUMNS = (
    "cluster_id",
    "priority_rank",
    "priority_tier",
    "EPI",
    "centroid_lat",
    "centroid_lon",
    "sample_location",
    "sample_junction",
    "dominant_police_station",
    "total_violations",
    "total_CIS",
    "mean_CIS",
    "max_CIS",
    "n_days_active",
    "n_unique_vehicles",
    "violations_per_active_day",
    "dominant_violation_type",
    "dominant_vehicle_type",
    "is_intersection",
)

# Value used when every row of a cell has no value for the column.
MODE_DEFAULTS: dict[str, str | None] = {
    "dominant_police_station": "Unknown",
    "sample_location": None,
    "sample_junction": "No Junction",
    "dominant_vehicle_type": "Unknown",
    "dominant_violation_type": "Unknown",
}

MODE_SOURCES: dict[str, str] = {
    "dominant_police_station": "police_station",
    "sample_location": "location",
    "sample_junction": "junction_name",
    "dominant_vehicle_type": "vehicle_type",
}


def zone_stats(scored: DataFrame, cfg: CityConfig = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Per cell: rows, sum / mean / max of CIS, centre, active days, distinct vehicles."""
    agg = scored.groupBy(*by, "cluster_id", "lat_idx", "lon_idx").agg(
        F.count(F.lit(1)).alias("total_violations"),
        F.sum("cis_h").alias("sum_h"),
        F.max("cis_h").alias("max_h"),
        F.count_distinct("date").alias("n_days_active"),
        F.count_distinct("vehicle_number").alias("n_unique_vehicles"),
    )
    return published_stats(agg, cfg, by)


def published_stats(totals: DataFrame, cfg: CityConfig = DEFAULT, by: Sequence[str] = (), more: Sequence[str] = ()) -> DataFrame:
    """Zone statistics from the totals of each cell; ``more`` names further columns to keep."""
    lat_step, lon_step = cfg.steps
    return totals.select(
        *by,
        "cluster_id",
        "total_violations",
        (F.col("sum_h") / 100.0).alias("total_CIS"),
        (F.col("sum_h") / 100.0 / F.col("total_violations")).alias("mean_CIS"),
        (F.col("max_h") / 100.0).alias("max_CIS"),
        cell_centre(F.col("lat_idx"), lat_step).alias("centroid_lat"),
        cell_centre(F.col("lon_idx"), lon_step).alias("centroid_lon"),
        "n_days_active",
        "n_unique_vehicles",
        (F.col("total_violations") / F.greatest(F.col("n_days_active"), F.lit(1))).alias("violations_per_active_day"),
        *more,
    )


def _tagger(name: str):
    """Element function tagging each array element with an attribute name."""

    def tag(x: Column) -> Column:
        return F.struct(F.lit(name).alias("attr"), x.cast("string").alias("value"))

    return tag


def keyed_modes(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column],
    arrays: Mapping[str, Column] | None = None,
    defaults: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Most frequent non-null value of several columns per key, ties to the smallest.

    ``columns`` maps an output name to a scalar column; ``arrays`` maps an
    output name to an array column whose every element counts once. Values are
    counted per (key, column, value) — a plain, spillable aggregate — and the
    winner is the minimum of (−count, value) per (key, column). No per-group
    value map is ever built, so a cell with millions of distinct addresses is
    no harder than any other.
    """
    arrays = arrays or {}
    defaults = defaults or {}
    # One generator over all attributes, so the input is read once.
    pairs = [F.struct(F.lit(n).alias("attr"), c.cast("string").alias("value")) for n, c in columns.items()]
    items = F.array(*pairs) if pairs else None
    for n, arr in arrays.items():
        exploded = F.transform(arr, _tagger(n))
        items = exploded if items is None else F.concat(items, exploded)
    stacked = df.select(*keys, F.explode(items).alias("kv")).select(*keys, "kv.attr", "kv.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy(*keys, "attr", "value").count()
    names = list(columns) + list(arrays)
    best = counts.groupBy(*keys).agg(
        *[
            F.min(F.when(F.col("attr") == n, F.struct((-F.col("count")).alias("neg"), F.col("value")))).alias(n)
            for n in names
        ]
    )
    out = [F.col(k) for k in keys]
    for n in names:
        v = F.col(f"{n}.value")
        d = defaults.get(n)
        out.append((F.coalesce(v, F.lit(d)) if d is not None else v).alias(n))
    return best.select(*out)


def zone_modes(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per cell: most frequent station, address, junction, vehicle type and label.

    Every scored row has at least one label, so every cell has a modal label
    and appears in the result; the other columns fall back to their defaults.
    """
    keys = [*by, "cluster_id"]
    return keyed_modes(
        scored,
        keys,
        {n: F.col(src) for n, src in MODE_SOURCES.items()},
        {"dominant_violation_type": F.col("labels")},
        MODE_DEFAULTS,
    )


def zone_profile(scored: DataFrame, cfg: CityConfig = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Zone statistics joined with the modal labels, one row per cell."""
    return zone_stats(scored, cfg, by).join(zone_modes(scored, by), [*by, "cluster_id"], "inner")


def qualify_zones(zones: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Cells with at least ``min_zone_rows`` rows on at least ``min_zone_days`` dates."""
    return zones.where(
        (F.col("total_violations") >= cfg.min_zone_rows) & (F.col("n_days_active") >= cfg.min_zone_days)
    )


def round_half_even(x: Column, places: int = 2) -> Column:
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def with_subscores(zones: DataFrame, cfg: CityConfig = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Min-max scores (0–100) of volume, persistence and severity, and the EPI.

    Minimum and maximum are taken over the given zones only (per ``by``
    group); a constant column scores 0.
    """
    w = Window.partitionBy(*by)

    def scaled(c: str) -> Column:
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return F.lit(100.0) * (F.col(c) - lo) / (hi - lo + F.lit(1e-9))

    wv, wp, ws = cfg.epi_weights
    return (
        zones.withColumn("score_volume", scaled("total_CIS"))
        .withColumn("score_persistence", scaled("violations_per_active_day"))
        .withColumn("score_severity", scaled("max_CIS"))
        .withColumn(
            "EPI",
            round_half_even(
                F.lit(wv) * F.col("score_volume")
                + F.lit(wp) * F.col("score_persistence")
                + F.lit(ws) * F.col("score_severity")
            ),
        )
    )


def tier_of(rank: Column, n: Column) -> Column:
    share = rank.cast("double") / n.cast("double")
    expr = None
    for name, bound in PRIORITY_TIERS:
        cond = share <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_TIER))


def rank_zones(zones: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """priority_rank 1…n by EPI descending (ties by cluster_id) and priority_tier."""
    order = Window.partitionBy(*by).orderBy(F.col("EPI").desc(), F.col("cluster_id").asc())
    return (
        zones.withColumn("priority_rank", F.row_number().over(order).cast("long"))
        .withColumn("n_zones", F.count(F.lit(1)).over(Window.partitionBy(*by)))
        .withColumn("priority_tier", tier_of(F.col("priority_rank"), F.col("n_zones")))
        .drop("n_zones")
    )


def tag_by_rank(zones: DataFrame, k: int = 10) -> DataFrame:
    """Heuristic intersection flag: the ``k`` best-ranked zones are chokepoints."""
    return zones.withColumn("is_intersection", (F.col("priority_rank") <= k).cast("int"))


def ranked_zones(scored: DataFrame, cfg: CityConfig = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Qualifying zones with sub-scores, EPI, rank and tier (no intersection flag)."""
    return ranked_profiles(zone_profile(scored, cfg, by), cfg, by)


def ranked_profiles(profiles: DataFrame, cfg: CityConfig = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """The same from the profile of every cell."""
    return qualify_zones(profiles, cfg).transform(lambda z: with_subscores(z, cfg, by)).transform(lambda z: rank_zones(z, by))


def hotspot_zones(scored: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """The ranked zone table with the rank-heuristic intersection flag."""
    return tag_by_rank(ranked_zones(scored, cfg)).select(*HOTSPOT_COLUMNS)


def zone_subscores(ranked: DataFrame) -> DataFrame:
    return ranked.select("cluster_id", "score_volume", "score_persistence", "score_severity", "EPI")


def tier_summary(zones: DataFrame) -> DataFrame:
    """Zone count and EPI range per tier present."""
    return zones.groupBy("priority_tier").agg(
        F.count(F.lit(1)).alias("n_zones"), F.min("EPI").alias("min_EPI"), F.max("EPI").alias("max_EPI")
    )


def priority_zones(zones: DataFrame, tiers: Sequence[str] = ("Critical", "High")) -> DataFrame:
    return zones.where(F.col("priority_tier").isin(*tiers))


def search_zones(zones: DataFrame, text: str = "", tier: str = "all", limit: int = 200) -> DataFrame:
    """Optional tier filter and case-insensitive substring match on address or
    station, best-ranked first."""
    out = zones
    if tier != "all":
        out = out.where(F.col("priority_tier") == F.lit(tier))
    if text:
        needle = F.lit(text.lower())
        hit = F.coalesce(F.lower("sample_location").contains(needle), F.lit(False)) | F.coalesce(
            F.lower("dominant_police_station").contains(needle), F.lit(False)
        )
        out = out.where(hit)
    return out.orderBy("priority_rank").limit(limit)


def top_critical(zones: DataFrame, k: int = 10, tiers: Sequence[str] = ("Critical",)) -> DataFrame:
    """The ``k`` best-ranked zones of the given tiers (Critical by default),
    numbered by stop_rank."""
    crit = zones.where(F.col("priority_tier").isin(*tiers)).orderBy("priority_rank").limit(k)
    return crit.select(
        F.row_number().over(Window.orderBy("priority_rank")).cast("int").alias("stop_rank"),
        "cluster_id",
        "priority_rank",
        "EPI",
        "centroid_lat",
        "centroid_lon",
        "sample_location",
        "total_CIS",
    )


def station_top_critical(zones: DataFrame, k: int = 10, tiers: Sequence[str] = ("Critical", "High")) -> DataFrame:
    """Per dominant station, its ``k`` best-ranked priority zones."""
    w = Window.partitionBy("dominant_police_station").orderBy("priority_rank")
    return (
        zones.where(F.col("priority_tier").isin(*tiers))
        .withColumn("station_rank", F.row_number().over(w).cast("int"))
        .where(F.col("station_rank") <= k)
        .select(
            "dominant_police_station",
            "station_rank",
            "cluster_id",
            "priority_rank",
            "EPI",
            "centroid_lat",
            "centroid_lon",
        )
    )


def zone_label_mix(scored: DataFrame, zones: DataFrame) -> DataFrame:
    """Per qualifying zone, how often each label occurs among its scored rows
    and its share of the zone's label occurrences (percent, 2 places).

    Shows which offence dominates a zone, to choose the enforcement action.
    """
    from curbwise.operators.joins import checked_broadcast

    keep = checked_broadcast(zones.select("cluster_id"))
    occ = (
        scored.join(keep, "cluster_id", "left_semi")
        .select("cluster_id", F.explode("labels").alias("violation_type"))
        .groupBy("cluster_id", "violation_type")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
    )
    total = F.sum("n_occurrences").over(Window.partitionBy("cluster_id"))
    return occ.select(
        "cluster_id",
        "violation_type",
        "n_occurrences",
        round_half_even(F.lit(100.0) * F.col("n_occurrences") / total).alias("share_pct"),
    )


def tier_changes(before: DataFrame, after: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Cells whose priority tier differs between two zone tables, with what ``new_rows`` add to them.

    Cells that are in one table only are included; their other tier is null.
    """
    old, new = (
        zones.select("cluster_id", F.col("priority_tier").alias(f"tier_{when}"), F.col("priority_rank").alias(f"rank_{when}"))
        for zones, when in ((before, "before"), (after, "after"))
    )
    changed = old.join(new, "cluster_id", "full").where(~F.col("tier_before").eqNullSafe(F.col("tier_after")))
    added = new_rows.groupBy("cluster_id").agg(F.count("*").alias("n"), F.sum("cis_h").alias("sum_h"))
    return changed.join(added, "cluster_id", "left").select(
        "cluster_id",
        "tier_before",
        "rank_before",
        "tier_after",
        "rank_after",
        F.coalesce("n", F.lit(0)).alias("new_violations"),
        (F.coalesce("sum_h", F.lit(0)) / 100.0).alias("new_cis"),
    )


def zone_rank_stability(scored: DataFrame, zones: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """How each zone's rank and tier change when any single week, Monday to Sunday, is left out.

    The rows are summed up once per cell and week. A run without a week takes
    that week's share from the cell's totals: a date lies in one week only,
    and the maximum is that of the weeks before and after. So the work grows
    with cells times weeks, not with rows times weeks.
    """
    weekly = scored.groupBy("cluster_id", F.date_trunc("week", "date").alias("week")).agg(
        F.count("*").alias("n"), F.sum("cis_h").alias("sum_h"), F.max("cis_h").alias("max_h"), F.count_distinct("date").alias("days")
    )
    runs = weekly.select("week").distinct()
    cell = Window.partitionBy("cluster_id")
    rest = Window.partitionBy("cluster_id").orderBy("week")
    before, after = rest.rowsBetween(Window.unboundedPreceding, -1), rest.rowsBetween(1, Window.unboundedFollowing)
    without = weekly.select(
        "cluster_id",
        "week",
        *[(F.sum(c).over(cell) - F.col(c)).alias(c) for c in ("n", "sum_h", "days")],
        F.greatest(F.max("max_h").over(before), F.max("max_h").over(after)).alias("max_h"),
    )
    whole = weekly.groupBy("cluster_id").agg(*[F.sum(c).alias(c) for c in ("n", "sum_h", "days")], F.max("max_h").alias("max_h"), F.collect_set("week").alias("weeks"))
    # Weeks in which a cell has no rows leave it as it is.
    absent = whole.join(F.broadcast(runs)).where(~F.array_contains("weeks", F.col("week"))).drop("weeks")
    stats = without.unionByName(absent).where("n > 0").select(
        "cluster_id",
        "week",
        F.col("n").alias("total_violations"),
        F.col("days").alias("n_days_active"),
        (F.col("sum_h") / 100.0).alias("total_CIS"),
        (F.col("max_h") / 100.0).alias("max_CIS"),
        (F.col("n") / F.greatest("days", F.lit(1))).alias("violations_per_active_day"),
    )
    ranked = qualify_zones(stats, cfg).transform(lambda z: with_subscores(z, cfg, ["week"])).transform(lambda z: rank_zones(z, ["week"]))
    each = ranked.select("cluster_id", F.col("priority_rank").alias("rank"), F.col("priority_tier").alias("tier"))
    n_runs = F.broadcast(runs.agg(F.count("*").alias("n_runs")))
    return (
        zones.select("cluster_id", "priority_rank", "priority_tier")
        .join(each, "cluster_id", "left")
        .groupBy("cluster_id", "priority_rank", "priority_tier")
        .agg(F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"), F.count_if(F.col("tier") == F.col("priority_tier")).alias("same"))
        .join(n_runs)
        .select("cluster_id", "priority_rank", "priority_tier", "n_runs", "best_rank", "worst_rank", (F.col("same") / F.col("n_runs")).alias("same_tier_share"))
    )
