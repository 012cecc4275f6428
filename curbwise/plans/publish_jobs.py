"""The whole batch run, from raw lines to every published table, report, forecaster and patrol plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators import cleaning as C
from curbwise.operators import offenders as O
from curbwise.operators import reports as R
from curbwise.operators import zones as Z
from curbwise.plans.forecast_jobs import train_forecaster
from curbwise.plans.inputs import ingested
from curbwise.plans.network_jobs import write_patrol_plan
from curbwise.plans.report_jobs import offender_report
from curbwise.plans.run_jobs import run_summary
from curbwise.plans.zone_jobs import HEURISTIC_METHOD, cell_concentration
from curbwise.session import new_output_dir, shared_dir
from curbwise.sources.writers import write_document, write_table

METHODS = {
    "scoring": "highest severity among the labels x vehicle weight x hour weight",
    "ranking": "0.5 x volume + 0.3 x persistence + 0.2 x severity, each scaled from 0 to 100 over the qualifying zones",
    "intersections": HEURISTIC_METHOD,
}


def publish_analysis_job(spark: SparkSession, data_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Writes every output of one run and publishes them together; returns (output, n_rows).

    The raw lines are read once, so all outputs describe the same lines even
    if the export grows meanwhile. A run writes to a folder of its own and is
    then entered in the catalog, whose last entry counts: readers see the old
    outputs or the new ones, never a mixture, and a run that failed changes
    nothing. Beside the outputs lie the rows removed per cleaning stage, the
    methods used, and the forecaster with its accuracy and importances.
    """
    out = new_output_dir(spark, "analysis")
    lines = write_table(ingested(spark, data_dir), f"{out}/lines")
    clean = write_table(C.with_impact(C.clean_violations(lines)), f"{out}/clean_rows")
    rows = write_table(C.with_grid_cell(clean.where("cis_h > 0")), f"{out}/scored_rows")
    stages = write_table(C.with_grid_cell(C.stage_reasons(lines)).select("created_ts", "reason", "cluster_id", "date"), f"{out}/stages")
    zones = write_table(Z.hotspot_zones(rows), f"{out}/hotspot_zones")
    vehicles = write_table(O.offender_stats(rows), f"{out}/vehicles")
    folds, codes = train_forecaster(rows, f"{out}/forecast")

    write_table(stages.where("reason IS NOT NULL").groupBy("reason").agg(F.count("*").alias("n_rows")), f"{out}/removed_rows")
    write_document(spark.createDataFrame([METHODS]), f"{out}/methods")
    reports = {
        "priority_zones": Z.priority_zones(zones),
        "station_summary": R.station_summary(rows),
        "violation_breakdown": R.violation_breakdown(rows),
        "vehicle_breakdown": R.vehicle_breakdown(rows),
        "hour_dow_heatmap": R.hour_dow_heatmap(rows),
        "daily_trend": R.daily_trend(rows),
        "score_distribution": R.score_distribution(clean),
        "dataset_profile": R.dataset_profile(clean),
        "cell_concentration": cell_concentration(rows),
        "offender_report": offender_report(vehicles),
        "run_summary": run_summary(stages, zones),
    }
    written = {name: write_table(report, f"{out}/{name}") for name, report in reports.items()}
    written |= {
        "hotspot_zones": zones,
        "forecast_training": folds,
        "encode_categories": codes,
        "patrol_routes": write_patrol_plan(Z.top_critical(zones), f"{out}/patrol_routes"),
    }
    listed = spark.createDataFrame([(name, df.count()) for name, df in written.items()], "output string, n_rows long")
    listed = write_table(listed.coalesce(1), f"{out}/outputs")
    entry = spark.range(1).select(F.lit(out).alias("folder"), F.current_timestamp().alias("published"))
    entry.write.mode("append").parquet(catalog_dir or default_catalog(spark))
    return listed


def default_catalog(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/curbwise/analysis_catalog"


def published(spark: SparkSession, output: str, catalog_dir: str | None = None) -> DataFrame:
    """The named output of the last published run, e.g. ``hotspot_zones``."""
    last = spark.read.parquet(catalog_dir or default_catalog(spark)).agg(F.max_by("folder", "published")).first()[0]
    places = {"forecast_training": "forecast/folds", "encode_categories": "forecast/codes_table", "patrol_routes": "patrol_routes/plan"}
    return spark.read.parquet(f"{last}/{places.get(output, output)}")
