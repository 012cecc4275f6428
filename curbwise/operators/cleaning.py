"""Ingest, deduplicate, clean and score violation lines.

The stages run in a fixed order and the order changes the result:
dated → deduplicated → inside the city box → not rejected by review →
at least one parsed label → positive impact score. Deduplication runs
before the status filter, so a rejected line followed by an approved twin
leaves neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwise.config import DEFAULT, CityConfig
from curbwise.functions.grid import cell_centre, cell_index, cluster_id
from curbwise.functions.labels import label_severity, parse_labels
from curbwise.functions.scoring import hundredths_to_double, impact_hundredths, vehicle_weight_tenths
from curbwise.functions.times import parse_offset_time, weekday_monday0

DEDUP_KEYS = ("latitude", "longitude", "vehicle_number", "created_ts")

INGESTED_COLUMNS = (
    "row_id",
    "latitude",
    "longitude",
    "created_ts",
    "modified_ts",
    "vehicle_number",
    "vehicle_type",
    "violation_type",
    "validation_status",
    "police_station",
    "location",
    "junction_name",
)

CLEAN_COLUMNS = (
    "row_id",
    "latitude",
    "longitude",
    "created_ts",
    "vehicle_number",
    "vehicle_type",
    "labels",
    "validation_status",
    "police_station",
    "location",
    "junction_name",
    "hour",
    "dow",
    "date",
)

SCORED_COLUMNS = (
    "row_id",
    "created_ts",
    "cluster_id",
    "labels",
    "vehicle_number",
    "vehicle_type",
    "police_station",
    "hour",
    "dow",
    "date",
    "cis",
)

# Removal reasons, in the order the stages run.
REASONS = ("undated", "duplicate", "outside_box", "invalid_status", "no_labels", "no_impact")


def ingest_violations(raw: DataFrame) -> DataFrame:
    """Typed lines: parsed created and modified times, unused text columns dropped."""
    return raw.select(
        "row_id",
        "latitude",
        "longitude",
        parse_offset_time(F.col("created_datetime")).alias("created_ts"),
        parse_offset_time(F.col("modified_datetime")).alias("modified_ts"),
        "vehicle_number",
        "vehicle_type",
        "violation_type",
        "validation_status",
        "police_station",
        "location",
        "junction_name",
    )


def dedupe_events(ingested: DataFrame, **more: Column) -> DataFrame:
    """One row per detection: the dated line with the smallest row_id.

    A detection is equal latitude, longitude, vehicle number and creation
    instant, nulls matching nulls. Written as an aggregate that keeps the
    minimum of (row_id, columns…) so that copies are merged map-side before
    the shuffle: a key repeated millions of times costs one row per task.
    ``more`` are further aggregates over a detection's lines.
    """
    dated = ingested.where(F.col("created_ts").isNotNull())
    rest = [c for c in ingested.columns if c not in DEDUP_KEYS and c != "row_id"]
    first = F.min(F.struct("row_id", *rest)).alias("first")
    return (
        dated.groupBy(*DEDUP_KEYS)
        .agg(first, *[c.alias(name) for name, c in more.items()])
        .select("first.row_id", *DEDUP_KEYS, *[f"first.{c}" for c in rest], *more)
    )


def in_box(cfg: CityConfig = DEFAULT) -> Column:
    lat0, lat1 = cfg.lat_range
    lon0, lon1 = cfg.lon_range
    return F.coalesce(
        F.col("latitude").between(lat0, lat1) & F.col("longitude").between(lon0, lon1),
        F.lit(False),
    )


def valid_status(cfg: CityConfig = DEFAULT) -> Column:
    """Null status (not yet reviewed) is valid; only exact invalid outcomes are not."""
    s = F.col("validation_status")
    return s.isNull() | ~s.isin(*cfg.invalid_statuses)


def with_time_features(df: DataFrame) -> DataFrame:
    """hour, dow (Monday 0) and date of created_ts in the session zone (UTC)."""
    return (
        df.withColumn("date", F.to_date("created_ts"))
        .withColumn("hour", F.hour("created_ts"))
        .withColumn("dow", weekday_monday0(F.col("date")))
    )


def clean_violations(ingested: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Dated, deduplicated, in-box, not-rejected rows with at least one label."""
    return clean_detections(dedupe_events(ingested), cfg)


def clean_detections(firsts: DataFrame, cfg: CityConfig = DEFAULT, more: Sequence[str] = ()) -> DataFrame:
    """The cleaning stages after deduplication; ``more`` names further columns to keep."""
    return (
        firsts.where(in_box(cfg))
        .where(valid_status(cfg))
        .withColumn("labels", parse_labels(F.col("violation_type")))
        .where(F.size("labels") > 0)
        .transform(with_time_features)
        .select(*CLEAN_COLUMNS, *more)
    )


def with_impact(clean: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Adds severity, the score in hundredths (cis_h) and as a double (cis)."""
    vw = vehicle_weight_tenths(F.col("vehicle_type"), cfg.vehicle_weight_tenths, cfg.default_vehicle_weight_tenths)
    return (
        clean.withColumn("severity", label_severity(F.col("labels"), cfg.label_severity))
        .withColumn("cis_h", impact_hundredths(F.col("severity"), vw, F.col("hour")))
        .withColumn("cis", hundredths_to_double(F.col("cis_h")))
    )


def with_grid_cell(df: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Adds lat_idx, lon_idx, cluster_id and the cell centre."""
    lat_step, lon_step = cfg.steps
    return (
        df.withColumn("lat_idx", cell_index(F.col("latitude"), lat_step))
        .withColumn("lon_idx", cell_index(F.col("longitude"), lon_step))
        .withColumn("cluster_id", cluster_id(F.col("lat_idx"), F.col("lon_idx")))
        .withColumn("cell_centroid_lat", cell_centre(F.col("lat_idx"), lat_step))
        .withColumn("cell_centroid_lon", cell_centre(F.col("lon_idx"), lon_step))
    )


def scored_rows(ingested: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Clean rows with a positive score, with every working column kept.

    Besides the published scored columns it keeps cis_h, severity,
    coordinates, location and junction, which the zone and offender jobs use.
    """
    return score_detections(dedupe_events(ingested), cfg)


def score_detections(firsts: DataFrame, cfg: CityConfig = DEFAULT, more: Sequence[str] = ()) -> DataFrame:
    """The scored rows of deduplicated lines; ``more`` names further columns to keep."""
    return (
        clean_detections(firsts, cfg, more)
        .transform(lambda d: with_impact(d, cfg))
        .where(F.col("cis_h") > 0)
        .transform(lambda d: with_grid_cell(d, cfg))
    )


def score_violations(ingested: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """The scored rows in their published shape."""
    return scored_rows(ingested, cfg).select(*SCORED_COLUMNS)


def assign_grid_cells(scored: DataFrame) -> DataFrame:
    return scored.select("row_id", "lat_idx", "lon_idx", "cluster_id", "cell_centroid_lat", "cell_centroid_lon")


def stage_reasons(ingested: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Every line with the first cleaning stage that removes it (null if scored).

    The first line of each detection is found with a map-side-combined
    aggregate on the detection key; marking lines is then a join on the
    unique row_id, so no task ever holds all copies of a hot detection.
    """
    firsts = (
        ingested.where(F.col("created_ts").isNotNull())
        .groupBy(*DEDUP_KEYS)
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", F.lit(True).alias("is_first"))
    )
    labels = parse_labels(F.col("violation_type"))
    vw = vehicle_weight_tenths(F.col("vehicle_type"), cfg.vehicle_weight_tenths, cfg.default_vehicle_weight_tenths)
    # All that needs the text columns comes before the join, so that they aren't shuffled.
    df = (
        ingested.withColumn("labels", labels)
        .withColumn("hour", F.hour("created_ts"))
        .withColumn("date", F.to_date("created_ts"))
        .withColumn("cis_h", impact_hundredths(label_severity(F.col("labels"), cfg.label_severity), vw, F.col("hour")))
    )
    if_first = (
        F.when(~in_box(cfg), "outside_box")
        .when(~valid_status(cfg), "invalid_status")
        .when(F.size("labels") == 0, "no_labels")
        .when(F.col("cis_h") <= 0, "no_impact")
    )
    reason = F.when(F.col("created_ts").isNull(), "undated").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("if_first"))
    return df.withColumn("if_first", if_first).join(firsts, "row_id", "left").withColumn("reason", reason).drop("if_first")


def removed_violations(ingested: DataFrame, cfg: CityConfig = DEFAULT) -> DataFrame:
    """Quarantine list: each line that is not scored, with its reason."""
    return stage_reasons(ingested, cfg).where(F.col("reason").isNotNull()).select("row_id", "reason")
