"""Jobs that build, rank and query the hotspot zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.config import DEFAULT, CityConfig
from curbwise.functions.text import first_parts
from curbwise.operators import cleaning as C
from curbwise.operators import zone_search
from curbwise.operators import zones as Z
from curbwise.operators.clusters import significant_hotspots
from curbwise.plans.inputs import ingested, scored, scored_table
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_table

HEURISTIC_METHOD = "rank heuristic: the 10 best-ranked zones are flagged as chokepoints"
NETWORK_METHOD = "road graph: nearest scoped node with more than 2 directed edges"


def write_zone_table(spark: SparkSession, zones: DataFrame, method: str, out_dir: str | None, name: str) -> DataFrame:
    """Writes the zone table as Parquet under ``<out>/zones`` and the tagging
    method as a one-line JSON record under ``<out>/method``; returns the zones
    read back, so later steps start from the written table."""
    out = out_dir or new_output_dir(spark, name)
    zones.write.parquet(f"{out}/zones")
    spark.createDataFrame([(method,)], "intersection_method string").coalesce(1).write.json(f"{out}/method")
    return spark.read.parquet(f"{out}/zones")


def hotspot_zones_table(spark: SparkSession, data_dir: str, cfg: CityConfig = DEFAULT, zones_dir: str | None = None) -> DataFrame:
    """The ranked zone table (rank-heuristic flag): read from ``zones_dir`` if given, else worked out and not yet written."""
    if zones_dir:
        return spark.read.parquet(zones_dir)
    return Z.hotspot_zones(scored_table(spark, data_dir, cfg), cfg)


def hotspot_zones_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: raw lines → cleaned, scored rows → ranked 150 m zones, written."""
    return write_zone_table(spark, hotspot_zones_table(spark, data_dir), HEURISTIC_METHOD, out_dir, "hotspot_zones")


def zone_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_stats(scored(spark, data_dir)).select(*Z.ZONE_STATS_COLUMNS)


def zone_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_modes(scored(spark, data_dir)).select(
        "cluster_id", "dominant_police_station", "sample_location", "sample_junction", "dominant_vehicle_type"
    )


def dominant_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir)
    return Z.keyed_modes(s, ["cluster_id"], {}, {"dominant_violation_type": F.col("labels")})


def zone_subscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_subscores(Z.ranked_zones(scored_table(spark, data_dir)))


def tier_summary_job(spark: SparkSession, data_dir: str, zones_dir: str | None = None) -> DataFrame:
    return Z.tier_summary(hotspot_zones_table(spark, data_dir, zones_dir=zones_dir))


def priority_zones_job(spark: SparkSession, data_dir: str, zones_dir: str | None = None) -> DataFrame:
    return Z.priority_zones(hotspot_zones_table(spark, data_dir, zones_dir=zones_dir))


def search_zones_job(
    spark: SparkSession, data_dir: str, text: str = "", tier: str = "all", limit: int = 200, index_dir: str | None = None
) -> DataFrame:
    """Zones by tier and text. With ``index_dir``, an index that ``zone_search.write_search_index`` stored, the export isn't read."""
    if index_dir is None:
        index_dir = new_output_dir(spark, "zone_search")
        zone_search.write_search_index(hotspot_zones_table(spark, data_dir), index_dir)
    return zone_search.search_index(spark, index_dir, text, tier, limit)


def top_critical_job(spark: SparkSession, data_dir: str, zones_dir: str | None = None) -> DataFrame:
    return Z.top_critical(hotspot_zones_table(spark, data_dir, zones_dir=zones_dir))


def station_top_critical_job(spark: SparkSession, data_dir: str, zones_dir: str | None = None) -> DataFrame:
    return Z.station_top_critical(hotspot_zones_table(spark, data_dir, zones_dir=zones_dir))


def zone_leaderboard_job(spark: SparkSession, data_dir: str, limit: int = 200, zones_dir: str | None = None) -> DataFrame:
    """The best-ranked zones with the first two parts of their address."""
    z = hotspot_zones_table(spark, data_dir, zones_dir=zones_dir).orderBy("priority_rank").limit(limit)
    return z.select(
        "priority_rank",
        "cluster_id",
        first_parts(F.col("sample_location"), 2).alias("short_location"),
        "priority_tier",
        "EPI",
        "is_intersection",
    )


def cell_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cells and the busiest cell's rows and share of scored rows."""
    return cell_concentration(scored(spark, data_dir))


def cell_concentration(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cluster_id").count().agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.max("count").alias("max_cell_rows"),
        F.try_divide(F.max("count").cast("double"), F.sum("count").cast("double")).alias("max_cell_share"),
    )


RESOLUTION_COLUMNS = ("cluster_id", "total_violations", "n_days_active", "total_CIS", "EPI", "priority_rank", "priority_tier")


def multi_resolution_zones_job(spark: SparkSession, data_dir: str, sizes=(75, 150, 300)) -> DataFrame:
    """The zone ranking at several cell sizes, one cleaning pass shared by all.

    The clean rows are scored once; each size re-derives only the cell of a
    row, and the three rankings run as one job keyed by size_m.
    """
    base = C.clean_violations(ingested(spark, data_dir)).transform(C.with_impact).where(F.col("cis_h") > 0)
    parts = []
    for size in sizes:
        cfg = DEFAULT.with_cell_size(size)
        parts.append(C.with_grid_cell(base, cfg).withColumn("size_m", F.lit(int(size))))
    allsizes = parts[0]
    for p in parts[1:]:
        allsizes = allsizes.unionByName(p)
    # Centres depend on the size, so rank on the statistics only.
    stats = allsizes.groupBy("size_m", "cluster_id").agg(
        F.count(F.lit(1)).alias("total_violations"),
        F.sum("cis_h").alias("sum_h"),
        F.max("cis_h").alias("max_h"),
        F.count_distinct("date").alias("n_days_active"),
    )
    stats = stats.select(
        "size_m",
        "cluster_id",
        "total_violations",
        "n_days_active",
        (F.col("sum_h") / 100.0).alias("total_CIS"),
        (F.col("max_h") / 100.0).alias("max_CIS"),
        (F.col("total_violations") / F.greatest(F.col("n_days_active"), F.lit(1))).alias("violations_per_active_day"),
    )
    ranked = (
        Z.qualify_zones(stats)
        .transform(lambda z: Z.with_subscores(z, DEFAULT, ["size_m"]))
        .transform(lambda z: Z.rank_zones(z, ["size_m"]))
    )
    return ranked.select("size_m", *RESOLUTION_COLUMNS)


def monthly_hotspot_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone ranking computed separately for each UTC calendar month."""
    s = scored(spark, data_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    stats = Z.zone_stats(s, DEFAULT, ["month"])
    ranked = (
        Z.qualify_zones(stats)
        .transform(lambda z: Z.with_subscores(z, DEFAULT, ["month"]))
        .transform(lambda z: Z.rank_zones(z, ["month"]))
    )
    return ranked.select("month", *RESOLUTION_COLUMNS)


def zone_label_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label occurrences and shares within each qualifying zone."""
    rows = scored_table(spark, data_dir)
    return Z.zone_label_mix(rows, Z.hotspot_zones(rows))


def significant_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that stand in a real cluster of impact rather than a chance one."""
    cells = write_table(Z.zone_stats(scored(spark, data_dir)), new_output_dir(spark, "zone_stats"))
    return significant_hotspots(cells)


def zone_rank_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each zone's priority depends on single weeks."""
    rows = scored_table(spark, data_dir)
    return Z.zone_rank_stability(rows, Z.hotspot_zones(rows))
