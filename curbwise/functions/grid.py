"""Square grid cells over latitude and longitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_index(coord: Column, step: float) -> Column:
    """Cell index of a coordinate: floor(coord / step)."""
    return F.floor(coord / F.lit(step)).cast("long")


def cluster_id(lat_idx: Column, lon_idx: Column) -> Column:
    """Cell id text '<lat index>_<lon index>'."""
    return F.concat(lat_idx.cast("string"), F.lit("_"), lon_idx.cast("string"))


def cell_centre(idx: Column, step: float) -> Column:
    """Centre coordinate of a cell: (index + 0.5) × step."""
    return (idx.cast("double") + F.lit(0.5)) * F.lit(step)
