"""Time parsing and calendar features of detection times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwise.config import MONSOON_MONTHS, TIME_BUCKETS, TIME_WEIGHT_TENTHS

# Accepted layout of exported times: a local date-time immediately followed by
# its UTC offset, e.g. 2026-01-05 08:15:00+05:30.
OFFSET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
OFFSET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def parse_offset_time(text: Column) -> Column:
    """Instant of an offset time text; null for any other layout or an impossible date."""
    return F.when(
        text.rlike(OFFSET_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(OFFSET_TIME_FORMAT)),
    )


def weekday_monday0(date: Column) -> Column:
    """Day of week with Monday = 0 … Sunday = 6."""
    return F.weekday(date)


def time_weight_tenths(hour: Column) -> Column:
    """Ambient-traffic multiplier of an hour of day, in tenths."""
    expr = None
    for first, last, weight in TIME_WEIGHT_TENTHS:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr


def time_bucket(hour: Column) -> Column:
    """Named part of the day of an hour (morning_peak, daytime_offpeak, …)."""
    expr = None
    for name, first, last in TIME_BUCKETS:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_monsoon(date: Column, months: tuple[int, ...] = MONSOON_MONTHS) -> Column:
    """1 when the month of ``date`` is a monsoon month, else 0."""
    return F.month(date).isin(*months).cast("int")


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of 2π·value/period, so that the ends of a cycle meet."""
    angle = F.lit(2.0 * 3.141592653589793) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
