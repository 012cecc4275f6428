"""Short forms of address text for dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_parts(text: Column, n: int = 2) -> Column:
    """The first ``n`` comma-separated parts, joined by commas, spaces kept."""
    return F.substring_index(text, ",", n)
