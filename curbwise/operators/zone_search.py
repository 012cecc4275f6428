"""Text search over zones by an index of the three-letter pieces of their addresses and stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators.zones import search_zones

PIECE = 3


def _pieces(text: Column) -> Column:
    lower = F.lower(text)
    starts = F.sequence(F.lit(1), F.greatest(F.length(lower) - PIECE + 1, F.lit(1)))
    return F.coalesce(F.transform(starts, lambda k: F.substr(lower, k, F.lit(PIECE))), F.array().cast("array<string>"))


def write_search_index(zones: DataFrame, path: str) -> None:
    """Stores the zones and, in order of the pieces, which zones hold each piece."""
    zones.write.parquet(f"{path}/zones")
    stored = zones.sparkSession.read.parquet(f"{path}/zones")
    pieces = stored.select("cluster_id", F.explode(F.array_union(_pieces(F.col("sample_location")), _pieces(F.col("dominant_police_station")))).alias("piece"))
    # In order, so that a search reads only the parts of the files that can hold its pieces.
    pieces.repartitionByRange("piece").sortWithinPartitions("piece").write.parquet(f"{path}/pieces")


def search_index(spark: SparkSession, path: str, text: str = "", tier: str = "all", limit: int = 200) -> DataFrame:
    """The result of :func:`search_zones`, from a stored index.

    Zones that hold every piece of the text are candidates, and checked for
    the text itself. A text shorter than a piece is looked for in all zones.
    """
    zones = spark.read.parquet(f"{path}/zones")
    needle = text.lower()
    pieces = {needle[k : k + PIECE] for k in range(len(needle) - PIECE + 1)}
    if pieces:
        held = spark.read.parquet(f"{path}/pieces").where(F.col("piece").isin(*sorted(pieces)))
        zones = zones.join(held.groupBy("cluster_id").count().where(F.col("count") == len(pieces)), "cluster_id", "left_semi")
    return search_zones(zones, text, tier, limit)
