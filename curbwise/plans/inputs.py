"""Shared entry points of the batch jobs: typed, cleaned and scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwise.config import DEFAULT, CityConfig
from curbwise.operators.cleaning import ingest_violations, scored_rows
from curbwise.session import new_output_dir, use_bounded_tasks, use_utc
from curbwise.sources.writers import write_table
from curbwise.sources.roads import read_road_edges, read_road_nodes
from curbwise.sources.violations import read_violations


def violations_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/violations.parquet"


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest_violations(use_bounded_tasks(read_violations(spark, violations_path(data_dir))))


def scored(spark: SparkSession, data_dir: str, cfg: CityConfig = DEFAULT) -> DataFrame:
    return scored_rows(ingested(spark, data_dir), cfg)


def scored_table(spark: SparkSession, data_dir: str, cfg: CityConfig = DEFAULT) -> DataFrame:
    """The scored rows written once to the shared folder and read back.

    Jobs that read the scored rows in several branches (zone statistics and
    modal values, say) start from this table, so cleaning and deduplication
    run once and the later stages do not depend on recomputing them.
    """
    return write_table(scored(spark, data_dir, cfg), new_output_dir(spark, "scored_rows"))


def road_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_road_nodes(spark, f"{data_dir.rstrip('/')}/road_nodes.parquet")


def road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_road_edges(spark, f"{data_dir.rstrip('/')}/road_edges.parquet")


def patrol_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/patrol_log.parquet")
