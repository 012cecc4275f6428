"""Jobs on repeat offenders' places, patrol effects and late review outcomes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators import daily_top, traces
from curbwise.operators import enforcement as E
from curbwise.operators import zones as Z
from curbwise.operators.cleaning import SCORED_COLUMNS, clean_violations
from curbwise.plans.inputs import ingested, patrol_log, scored, scored_table
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_table


def chronic_vehicle_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chronic vehicle, the cells where it repeats most, to target notices by place."""
    return E.chronic_vehicle_zones(scored(spark, data_dir))


def enforcement_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in a zone's daily impact after patrols start there, against the city's trend."""
    rows = scored_table(spark, data_dir)
    return E.enforcement_effect(rows, Z.hotspot_zones(rows), patrol_log(spark, data_dir))


def enforcement_displacement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of impact where patrols start and in the unpatrolled cells around."""
    rows = scored_table(spark, data_dir)
    patrols = patrol_log(spark, data_dir)
    starts = write_table(E.enforcement_effect(rows, Z.hotspot_zones(rows), patrols), new_output_dir(spark, "patrol_starts"))
    return E.enforcement_displacement(rows, starts, patrols)


def patrol_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that patrols spend in each cell beside its impact."""
    rows = scored_table(spark, data_dir)
    return E.patrol_coverage(rows, Z.hotspot_zones(rows), patrol_log(spark, data_dir))


def review_corrections_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detections to add to or remove from the scored table by their last review outcome.

    Also writes the corrected scored table, to ``scored_rows`` under ``out_dir``.
    """
    out = out_dir or new_output_dir(spark, "review_corrections")
    rows = write_table(E.reviewed_detections(ingested(spark, data_dir)), f"{out}/reviewed")
    now = F.coalesce(F.col("change") == "add", F.lit(False)) | (F.col("counts") & F.col("change").isNull())
    write_table(rows.where(now).select(*SCORED_COLUMNS), f"{out}/scored_rows")
    return rows.where("change IS NOT NULL").select("row_id", "change", F.col("outcome.row_id").alias("outcome_row_id"), "cluster_id", "cis")


def parking_stays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated detections of a vehicle left standing in one place, joined into one stay."""
    return traces.parking_stays(scored(spark, data_dir))


def impossible_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle numbers seen at two places too far apart to drive between: misread or copied plates."""
    return traces.impossible_trips(clean_violations(ingested(spark, data_dir)))


def period_top_offenders_job(
    spark: SparkSession, data_dir: str, first_date: date | None = None, last_date: date | None = None, summaries_dir: str | None = None
) -> DataFrame:
    """The twenty most frequent vehicles of a period, the last 30 dates by default.

    With ``summaries_dir``, where ``daily_top.write_daily_summaries`` stored a
    summary per date, the export isn't read.
    """
    if summaries_dir is None:
        summaries_dir = new_output_dir(spark, "vehicle_summaries")
        daily_top.write_daily_summaries(scored(spark, data_dir), summaries_dir)
    last = last_date or spark.read.parquet(summaries_dir).agg(F.max("date")).first()[0]
    first = first_date or (last and last - timedelta(29))
    return daily_top.period_top_offenders(spark, summaries_dir, first, last)
