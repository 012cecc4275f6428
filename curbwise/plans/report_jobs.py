"""Report jobs over the scored rows: time patterns, stations, labels,
vehicles, repeat offenders and dashboard-ready top-N tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators import cleaning as C
from curbwise.operators import offenders as O
from curbwise.operators import reports as R
from curbwise.operators import zones as Z
from curbwise.plans.inputs import ingested, scored, scored_table
from curbwise.plans.zone_jobs import hotspot_zones_table
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_document, write_records, write_table


def score_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_distribution(C.with_impact(C.clean_violations(ingested(spark, data_dir))))


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dataset_profile(C.clean_violations(ingested(spark, data_dir)))


def hour_dow_heatmap_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 7 × 24 matrix, stored as a table and as one JSON document day → hour → value."""
    out = out_dir or new_output_dir(spark, "hour_dow_heatmap")
    matrix = write_table(R.hour_dow_heatmap(scored(spark, data_dir)), f"{out}/table")
    matrix.agg(R.heatmap_document(matrix).alias("value")).coalesce(1).write.text(f"{out}/document")
    return matrix


def hourly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_totals(scored(spark, data_dir))


def station_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "station_summary")
    return write_records(R.station_summary(scored(spark, data_dir)), out).orderBy(F.desc("total_CIS"), "police_station")


def violation_breakdown_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "violation_breakdown")
    return write_records(R.violation_breakdown(scored(spark, data_dir)), out)


def vehicle_breakdown_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "vehicle_breakdown")
    return write_records(R.vehicle_breakdown(scored(spark, data_dir)), out)


def daily_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = R.daily_trend(scored(spark, data_dir))
    return t.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "total_CIS", "violation_count")


def daily_trend_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "daily_trend")
    return write_records(daily_trend_table(spark, data_dir), out)


def station_daily_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir).where(F.col("police_station").isNotNull())
    return R.daily_trend(s, ["police_station"])


def time_bucket_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.time_bucket_profile(scored(spark, data_dir))


def top_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_labels(R.violation_breakdown(scored(spark, data_dir)))


def top_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_stations(R.station_summary(scored(spark, data_dir)))


def top_vehicle_types_with_rest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_with_rest(R.vehicle_breakdown(scored(spark, data_dir)))


def deterrence_scenarios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.deterrence_scenarios(Z.top_critical(hotspot_zones_table(spark, data_dir)))


# Repeat offenders.


def offenders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.offender_stats(scored(spark, data_dir))


def offender_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return offenders_table(spark, data_dir).drop("sum_h")


def chronic_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.chronic_share(O.vehicle_totals(scored(spark, data_dir)))


def top_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_share(O.vehicle_totals(scored(spark, data_dir)))


def approx_top_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.approx_top_share(write_table(O.vehicle_totals(scored(spark, data_dir)), new_output_dir(spark, "vehicle_totals")))


def lorenz_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.lorenz_curve(O.vehicle_totals(scored(spark, data_dir)))


def top_offenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.leading_offenders(scored_table(spark, data_dir))


def offender_report(offenders: DataFrame) -> DataFrame:
    """One nested row: top shares, chronic share, Lorenz points and top vehicles.

    Each part is a one-row aggregate; the parts are stacked with a union and
    folded into one row by ``first(ignorenulls)``, so no join is needed.
    """
    shares = O.top_share(offenders).agg(
        *[F.max(F.when(F.col("pct") == p, F.col("cis_share"))).alias(f"top_{p}_pct_cis_share") for p in (1, 5, 10, 20)]
    )
    chronic = O.chronic_share(offenders)
    lorenz = O.lorenz_curve(offenders).agg(
        F.array_sort(F.collect_list(F.struct(F.col("x").cast("int").alias("x"), F.col("y").cast("double").alias("y")))).alias(
            "lorenz_curve_data"
        )
    )
    top = O.top_offenders(offenders).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "vehicle_number", "n_violations", "total_cis", "zones_hit"))),
            lambda r: F.struct(
                r["vehicle_number"].alias("vehicle_number"),
                r["n_violations"].alias("n_violations"),
                r["total_cis"].alias("total_cis"),
                r["zones_hit"].alias("zones_hit"),
            ),
        ).alias("top_chronic_offenders")
    )
    stacked = (
        shares.unionByName(chronic, allowMissingColumns=True)
        .unionByName(lorenz, allowMissingColumns=True)
        .unionByName(top, allowMissingColumns=True)
    )
    cols = [
        "top_1_pct_cis_share",
        "top_5_pct_cis_share",
        "top_10_pct_cis_share",
        "top_20_pct_cis_share",
        "chronic_count",
        "chronic_population_share_pct",
        "chronic_cis_share_pct",
        "total_unique_vehicles",
        "lorenz_curve_data",
        "top_chronic_offenders",
    ]
    return stacked.coalesce(1).agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def offender_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The offender report, written as one JSON document with nulls kept."""
    out = out_dir or new_output_dir(spark, "offender_report")
    # The per-vehicle table feeds four parts: store it once instead of recomputing it.
    vehicles = write_table(offenders_table(spark, data_dir), f"{out}/vehicles")
    return write_document(offender_report(vehicles), f"{out}/report")


# Approximate statistics.


def approx_zone_unique_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from curbwise.operators.approx import approx_distinct

    t = approx_distinct(scored(spark, data_dir), ["cluster_id"], "vehicle_number")
    return t.select("cluster_id", F.col("n_rows").alias("total_violations"), "approx_unique_vehicles")


def approx_station_unique_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from curbwise.operators.approx import approx_distinct

    s = scored(spark, data_dir).where(F.col("police_station").isNotNull()).withColumn(
        "month", F.date_format("date", "yyyy-MM")
    )
    return approx_distinct(s, ["police_station", "month"], "vehicle_number")


def approx_score_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from curbwise.operators.approx import approx_quantiles

    return approx_quantiles(scored(spark, data_dir), "cis")


def zone_week_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly impact per qualifying zone with the change from the week before."""
    from curbwise.plans.inputs import scored_table

    rows = scored_table(spark, data_dir)
    return R.zone_week_trend(rows, Z.hotspot_zones(rows))


def station_chronic_offenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten chronic vehicles of each police station, by impact."""
    return O.station_chronic_offenders(scored(spark, data_dir))
