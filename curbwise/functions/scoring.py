"""Congestion Impact Score (CIS) of one violation.

CIS = severity × vehicle weight × time weight. The two weights have one
decimal, so the score is carried as an exact integer number of hundredths
(``cis_h``); sums over any partitioning are then exact, and the double value
is derived last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwise.functions.times import time_weight_tenths


def vehicle_weight_tenths(vehicle_type: Column, weights: Mapping[str, int], default: int) -> Column:
    """Footprint weight of a vehicle type in tenths; unknown or null gives ``default``."""
    items = sorted(weights.items())
    table = F.create_map(*[F.lit(x) for kv in items for x in kv])
    return F.coalesce(F.try_element_at(table, vehicle_type), F.lit(default))


def impact_hundredths(severity: Column, vehicle_tenths: Column, hour: Column) -> Column:
    """CIS in integer hundredths."""
    return (severity.cast("long") * vehicle_tenths * time_weight_tenths(hour)).cast("long")


def hundredths_to_double(c: Column) -> Column:
    return (c / F.lit(100.0)).cast("double")
