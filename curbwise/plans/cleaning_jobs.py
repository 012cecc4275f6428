"""Jobs over the cleaning stages: typed lines, deduplication, labels,
clean and scored rows, and the quarantine list of removed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.functions.labels import label_severity as severity_of
from curbwise.functions.labels import parse_labels
from curbwise.config import DEFAULT
from curbwise.operators import cleaning as C
from curbwise.plans.inputs import ingested, scored
from curbwise.session import new_output_dir


def ingest_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed export lines, one per line, none dropped."""
    return ingested(spark, data_dir)


def dedupe_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line (smallest row_id) of each detection; only the key columns
    and row_id are read."""
    lines = ingested(spark, data_dir).where(F.col("created_ts").isNotNull())
    firsts = lines.groupBy(*C.DEDUP_KEYS).agg(F.min("row_id").alias("row_id"))
    return firsts.select("row_id", *C.DEDUP_KEYS)


def parse_violation_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label list and label count of every line."""
    return ingested(spark, data_dir).select(
        "row_id", parse_labels(F.col("violation_type")).alias("labels")
    ).withColumn("n_labels", F.size("labels"))


def clean_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_violations(ingested(spark, data_dir))


def label_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_violations(ingested(spark, data_dir)).select(
        "row_id", severity_of(F.col("labels"), DEFAULT.label_severity).alias("severity")
    )


def score_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir).select(*C.SCORED_COLUMNS)


def assign_grid_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.assign_grid_cells(scored(spark, data_dir))


def removed_violations_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the quarantine list (row_id, reason) as a Parquet table and
    returns it read back from the written files."""
    out = out_dir or new_output_dir(spark, "removed_violations")
    C.removed_violations(ingested(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)
