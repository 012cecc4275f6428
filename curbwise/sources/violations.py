"""The raw violation export: one row per exported line.

Every field but the coordinates is text exactly as exported. The schema is
explicit and columns are matched by name, so a reordered export still reads
correctly. ``row_id`` is the line's position in the export (ingest order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("row_id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("created_datetime", T.StringType()),
    ("modified_datetime", T.StringType()),
    ("vehicle_number", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("violation_type", T.StringType()),
    ("validation_status", T.StringType()),
    ("police_station", T.StringType()),
    ("location", T.StringType()),
    ("junction_name", T.StringType()),
    ("description", T.StringType()),
    ("closed_datetime", T.StringType()),
    ("action_taken_timestamp", T.StringType()),
)

VIOLATIONS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

# Text tokens a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "nan", "NaN", "None")


def read_violations(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet export with the fixed schema (columns matched by name)."""
    return spark.read.schema(VIOLATIONS_SCHEMA).parquet(path)


def read_violations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed CSV export.

    Quotes are escaped by doubling, as spreadsheet exports write them. Columns
    are read by header name as text and then cast by name, so the column order
    of the file does not matter. A file without ``row_id`` gets one from the
    file name, block offset and position, captured at the scan.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if "row_id" not in raw.columns:
        raw = with_ingest_position(raw)
    cols = []
    for name, dtype in RAW_COLUMNS:
        if name in raw.columns:
            c = F.col(f"`{name}`")
            if name != "row_id":
                c = F.when(~c.isin(*CSV_NULL_TOKENS), c)
            cols.append(c.try_cast(dtype).alias(name) if not isinstance(dtype, T.StringType) else c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def with_ingest_position(raw: DataFrame) -> DataFrame:
    """Adds ``row_id``: the line's position in the export (files in path
    order, then lines in file order), numbered from 0.

    Lines are counted per file split; a running sum over the splits (one
    small row each) gives every split's first position, which is added to the
    line's place within its split. Within a task, monotonically increasing
    ids are consecutive, so the place is the id minus the split's smallest id.
    """
    from pyspark.sql import Window

    from curbwise.operators.joins import checked_broadcast

    marked = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = marked.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    run = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_start", F.coalesce(F.sum("_n").over(run), F.lit(0))).drop("_n")
    out = marked.join(checked_broadcast(splits), ["_file", "_block"], "inner")
    return out.withColumn("row_id", F.col("_start") + F.col("_mono") - F.col("_first")).drop(
        "_file", "_block", "_mono", "_first", "_start"
    )
