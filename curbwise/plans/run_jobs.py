"""The run record and the one-shot batch run that writes every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators import cleaning as C
from curbwise.operators import offenders as O
from curbwise.operators import reports as R
from curbwise.operators import zones as Z
from curbwise.plans import forecast_jobs
from curbwise.plans.inputs import ingested
from curbwise.plans.report_jobs import offender_report
from curbwise.plans.zone_jobs import cell_concentration
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_document, write_records, write_table

RUN_COLUMNS = (
    "raw_rows",
    "after_cleaning",
    "congestion_relevant_rows",
    "clustered_rows",
    "n_grid_cells_touched",
    "n_qualifying_hotspot_zones",
    "n_intersection_chokepoints",
    "date_range_start",
    "date_range_end",
)


def run_summary(stages: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: rows surviving each cleaning stage, cells, zones, chokepoints
    and the date range of clean rows. ``stages`` is ``stage_reasons`` output
    with grid cells; the parts are one-row aggregates folded into one row."""
    r = F.col("reason")
    scored_row = r.isNull()
    counts = stages.agg(
        F.count_if(F.col("created_ts").isNotNull()).alias("raw_rows"),
        F.count_if(scored_row | r.isin("no_labels", "no_impact")).alias("after_cleaning"),
        F.count_if(scored_row).alias("congestion_relevant_rows"),
        F.count_if(scored_row).alias("clustered_rows"),
        F.count_distinct(F.when(scored_row, F.col("cluster_id"))).alias("n_grid_cells_touched"),
        F.date_format(F.min(F.when(scored_row | (r == "no_impact"), F.col("date"))), "yyyy-MM-dd").alias("date_range_start"),
        F.date_format(F.max(F.when(scored_row | (r == "no_impact"), F.col("date"))), "yyyy-MM-dd").alias("date_range_end"),
    )
    z = zones.agg(
        F.count(F.lit(1)).alias("n_qualifying_hotspot_zones"),
        F.coalesce(F.sum("is_intersection"), F.lit(0)).cast("long").alias("n_intersection_chokepoints"),
    )
    stacked = counts.unionByName(z, allowMissingColumns=True)
    return stacked.coalesce(1).agg(*[F.first(c, ignorenulls=True).alias(c) for c in RUN_COLUMNS])


def stages_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_grid_cell(C.stage_reasons(ingested(spark, data_dir)))


def run_summary_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zones: DataFrame | None = None
) -> DataFrame:
    """The run record, written as one JSON document; ``zones`` are the ranked zones if already at hand."""
    from curbwise.plans.zone_jobs import hotspot_zones_table

    out = out_dir or new_output_dir(spark, "run_summary")
    zones = zones if zones is not None else hotspot_zones_table(spark, data_dir)
    record = run_summary(stages_with_cells(spark, data_dir), zones)
    return write_document(record, f"{out}/run_summary")


def violation_reports_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, with_forecast: bool = False
) -> DataFrame:
    """Writes every city-wide report from one stored copy of the scored rows.

    Clean rows and, of these, scored rows are written once, and every report
    reads these tables. Returns one row per written output: its name, path
    and row count.
    """
    out = out_dir or new_output_dir(spark, "violation_reports")
    clean = write_table(C.with_impact(C.clean_violations(ingested(spark, data_dir))), f"{out}/clean_rows")
    scored = write_table(C.with_grid_cell(clean.where("cis_h > 0")).drop("created_ts"), f"{out}/scored_rows")
    zones = write_table(Z.hotspot_zones(scored), f"{out}/hotspot_zones")
    written: list[tuple[str, str, int]] = [("hotspot_zones", f"{out}/hotspot_zones", zones.count())]

    def keep(name: str, df: DataFrame, kind: str = "records") -> None:
        path = f"{out}/{name}"
        back = write_records(df, path) if kind == "records" else write_document(df, path)
        written.append((name, path, back.count()))

    keep("score_distribution", R.score_distribution(clean), kind="document")
    keep("dataset_profile", R.dataset_profile(clean), kind="document")
    keep("cell_concentration", cell_concentration(scored), kind="document")
    keep("station_summary", R.station_summary(scored))
    keep("violation_breakdown", R.violation_breakdown(scored))
    keep("vehicle_breakdown", R.vehicle_breakdown(scored))
    keep(
        "daily_trend",
        R.daily_trend(scored).select(F.date_format("date", "yyyy-MM-dd").alias("date"), "total_CIS", "violation_count"),
    )
    heat = write_table(R.hour_dow_heatmap(scored), f"{out}/hour_dow_heatmap_table")
    heat.agg(R.heatmap_document(heat).alias("value")).coalesce(1).write.text(f"{out}/hour_dow_heatmap")
    written.append(("hour_dow_heatmap", f"{out}/hour_dow_heatmap", 1))
    keep("hourly_profile", R.hourly_totals(scored))
    keep("time_bucket_profile", R.time_bucket_profile(scored))
    keep("tier_summary", Z.tier_summary(zones))
    keep("priority_zones", Z.priority_zones(zones))
    keep("deterrence_scenarios", R.deterrence_scenarios(Z.top_critical(zones)))
    vehicles = write_table(O.offender_stats(scored), f"{out}/offender_stats")
    keep("offender_report", offender_report(vehicles), kind="document")
    if with_forecast:
        forecast_jobs.forecast_training_job(spark, data_dir, f"{out}/forecast")
    keep("run_summary", run_summary(stages_with_cells(spark, data_dir), zones), kind="document")
    return spark.createDataFrame(written, "report string, path string, n_rows bigint")
