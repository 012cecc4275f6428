"""Expected impact of every zone for each hour of the coming days, seen before or not.

A zone's hourly rate is drawn towards its own daily level spread over the day
as its station's impact is, and the station's hours towards the city's: the
fewer dates there are, the more the larger area counts. How strongly, and how
fast old dates lose weight, is chosen by forecasting the last known week.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.session import new_output_dir
from curbwise.sources.writers import write_table


@dataclass(frozen=True)
class RateParams:
    # Days after which a date counts half.
    half_life: float = 60.0
    # Days of evidence that the larger area's hours are worth.
    prior_days: float = 30.0


HALF_LIVES = (14.0, 60.0, 3650.0)
PRIOR_DAYS = (30.0, 150.0, 600.0, 3000.0)
# Days of evidence that an even week is worth against the city's own weekdays.
_EVEN_WEEK_DAYS = 8.0


def hourly_impact(scored: DataFrame) -> DataFrame:
    """Impact per cell, date and hour, in hundredths; hours without rows are absent."""
    return scored.groupBy("cluster_id", "date", "hour").agg(F.sum("cis_h").alias("cis_h"))


def _weekday_factors(hourly: DataFrame, weight: Column, weights: dict[date, float]) -> list[float]:
    """How much more than the mean day each weekday has, Monday first."""
    days = Counter()
    for d, w in weights.items():
        days[d.weekday()] += w
    found = dict(hourly.groupBy(F.weekday("date")).agg(F.sum(F.col("cis_h") * weight)).collect())
    mean = sum(found.values()) / sum(weights.values())
    return [(found.get(d, 0.0) + _EVEN_WEEK_DAYS * mean) / (days[d] + _EVEN_WEEK_DAYS) / mean if mean else 1.0 for d in range(7)]


def hourly_rates(hourly: DataFrame, zones: DataFrame, first: date, start: date, half_life: float, prior_days: Sequence[float]) -> DataFrame:
    """(cluster_id, date, hour, rate_0, rate_1…) for the week from ``start``: expected hundredths for each of ``prior_days``.

    Only dates from ``first`` to the day before ``start`` are used. ``zones``
    has cluster_id and dominant_police_station; every zone gets 168 rows.
    """
    past = hourly.where(F.col("date").between(first, start - timedelta(1)))
    weights = {start - timedelta(n): 0.5 ** ((n - 1) / half_life) for n in range(1, (start - first).days + 1)}
    total_weight = sum(weights.values())
    weight = F.pow(F.lit(0.5), (F.date_diff(F.lit(start), "date") - 1) / half_life)
    factors = F.array(*map(F.lit, _weekday_factors(past, weight, weights)))

    known = past.groupBy("cluster_id", "hour").agg(F.sum(F.col("cis_h") * weight).alias("own"))
    calendar = zones.select("cluster_id", F.col("dominant_police_station").alias("station"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    # The calendar is bounded by the cells of the city, so its sums per area are small windows.
    grid = calendar.join(known, ["cluster_id", "hour"], "left").fillna(0.0, ["own"])
    total = lambda *by: F.sum("own").over(Window.partitionBy(*by))
    grid = grid.withColumns({"zone": total("cluster_id"), "station_hour": total("station", "hour"), "station_all": total("station"), "city_hour": total("hour")})
    grid = grid.withColumn("city_all", F.sum("city_hour").over(Window.partitionBy("cluster_id")))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(1 / 24))

    def rate(prior: float) -> Column:
        own = total_weight / (total_weight + prior)
        station = own * share("station_hour", "station_all") + (1 - own) * share("city_hour", "city_all")
        return (own * F.col("own") + (1 - own) * F.col("zone") * station) / total_weight

    days = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(6)))).alias("date")
    rates = grid.select("cluster_id", "hour", days, *[rate(p).alias(f"rate_{k}") for k, p in enumerate(prior_days)])
    factor = F.get(factors, F.weekday("date"))
    return rates.withColumns({f"rate_{k}": F.col(f"rate_{k}") * factor for k in range(len(prior_days))})


def choose_params(hourly: DataFrame, zones: DataFrame, first: date, last: date) -> RateParams:
    """The parameters that forecast the last known week best, given all dates before it."""
    start = last - timedelta(6)
    if (start - first).days < 14:
        return RateParams()
    errors = {}
    for half_life in HALF_LIVES:
        rates = hourly_rates(hourly, zones, first, start, half_life, PRIOR_DAYS)
        true = F.coalesce("cis_h", F.lit(0))
        found = rates.join(hourly, ["cluster_id", "date", "hour"], "left").agg(*[F.avg(F.pow(F.col(f"rate_{k}") - true, 2)) for k in range(len(PRIOR_DAYS))]).first()
        errors |= {(half_life, prior): e for prior, e in zip(PRIOR_DAYS, found) if e is not None}
    return RateParams(*min(errors, key=errors.get)) if errors else RateParams()


def week_ahead_risk(scored: DataFrame, zones: DataFrame, params: RateParams | None = None) -> DataFrame:
    """(cluster_id, date, hour, predicted_cis) for each of ``zones`` and every hour of the week after the last scored date."""
    hourly = write_table(hourly_impact(scored), new_output_dir(scored.sparkSession, "hourly_impact"))
    first, last = hourly.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return scored.sparkSession.createDataFrame([], "cluster_id string, date date, hour int, predicted_cis double")
    params = params or choose_params(hourly, zones, first, last)
    rates = hourly_rates(hourly, zones, first, last + timedelta(1), params.half_life, [params.prior_days])
    return rates.select("cluster_id", "date", "hour", (F.col("rate_0") / 100.0).alias("predicted_cis"))
