"""Zone-hour series and forecaster features.

The series is sparse: one row per (cell, date, hour, station) that has scored
rows. Windows are partitioned by cell, whose zone-hours are bounded by the
hours in the data times the stations serving it, however many rows a busy
cell has. The global position used for chronological folds is built from
per-hour counts (one small row per hour) instead of one global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwise.functions.times import cyclical, is_monsoon, weekday_monday0
from curbwise.operators.joins import checked_broadcast

SERIES_KEYS = ("cluster_id", "date", "hour", "police_station")
FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
    "lag_1h_cis",
    "lag_24h_cis",
    "is_monsoon",
    "police_station_enc",
    "vehicle_type_enc",
    "cluster_id_enc",
)
CODED_COLUMNS = ("police_station", "dominant_vehicle", "cluster_id")
# Code given to a category value that the code table has not seen.
UNSEEN_CODE = -1


def zone_hour_series(scored: DataFrame, default_vehicle: str = "OTHERS") -> DataFrame:
    """Per (cell, date, hour, station): CIS sum, rows and the modal vehicle type.

    Rows are first counted per vehicle type within each zone-hour (a
    map-side-combined aggregate); the zone-hour totals and the mode (largest
    count, ties to the smallest type) come from that in a second aggregate.
    """
    keys = list(SERIES_KEYS)
    per_type = (
        scored.where(F.col("police_station").isNotNull())
        .groupBy(*keys, "vehicle_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cis_h").alias("s"))
    )
    best = F.min(F.when(F.col("vehicle_type").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("vehicle_type"))))
    series = per_type.groupBy(*keys).agg(
        F.sum("n").alias("violation_count"), F.sum("s").alias("sum_h"), best.alias("best")
    )
    dow = weekday_monday0(F.col("date"))
    return series.select(
        "cluster_id",
        "date",
        "hour",
        dow.cast("int").alias("dow"),
        (dow >= 5).cast("int").alias("is_weekend"),
        "police_station",
        (F.col("sum_h") / F.lit(100.0)).alias("total_cis"),
        "violation_count",
        F.coalesce(F.col("best.vehicle_type"), F.lit(default_vehicle)).alias("dominant_vehicle"),
    )


def lag_features(series: DataFrame, offsets: Sequence[int] = (1, 24)) -> DataFrame:
    """total_cis of the row 1 and 24 positions earlier within the same cell,
    ordered by (date, hour, station); 0 when there is none (row lags)."""
    w = Window.partitionBy("cluster_id").orderBy("date", "hour", "police_station")
    out = series
    for n in offsets:
        out = out.withColumn(f"lag_{n}h_cis", F.lag("total_cis", n, 0.0).over(w))
    return out


def epoch_hour(date_col: str = "date", hour_col: str = "hour"):
    return F.unix_date(F.col(date_col)).cast("long") * 24 + F.col(hour_col)


def clock_lag_features(series: DataFrame, offsets: Sequence[int] = (1, 24)) -> DataFrame:
    """The cell's total CIS (all stations) exactly 1 and 24 clock hours earlier.

    Hourly cell totals are shifted forward by each offset and stacked, so a
    single aggregate and one equi-join on (cell, hour) attach every lag.
    """
    hourly = series.groupBy("cluster_id", epoch_hour().alias("eh")).agg(F.sum("total_cis").alias("tot"))
    shifted = None
    for n in offsets:
        part = hourly.select(
            "cluster_id",
            (F.col("eh") + n).alias("eh"),
            *[(F.col("tot") if m == n else F.lit(None).cast("double")).alias(f"lag_{m}h_cis") for m in offsets],
        )
        shifted = part if shifted is None else shifted.unionByName(part)
    lags = shifted.groupBy("cluster_id", "eh").agg(*[F.max(f"lag_{m}h_cis").alias(f"lag_{m}h_cis") for m in offsets])
    out = series.withColumn("eh", epoch_hour()).join(lags, ["cluster_id", "eh"], "left").drop("eh")
    return out.fillna(0.0, subset=[f"lag_{m}h_cis" for m in offsets])


def with_positions(series: DataFrame) -> DataFrame:
    """position 0…N−1 in (date, hour, cluster_id, police_station) order, and N.

    Rows are counted per clock hour; a running sum over those few hour rows
    gives each hour's first position, which is broadcast (one row per hour
    in the data) and added to a row number within the hour.
    """
    per_hour = series.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("c"))
    run = Window.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        "date",
        "hour",
        F.coalesce(F.sum("c").over(run), F.lit(0)).alias("start"),
        F.sum("c").over(Window.partitionBy()).alias("N"),
    )
    within = Window.partitionBy("date", "hour").orderBy("cluster_id", "police_station")
    return (
        series.join(checked_broadcast(offsets), ["date", "hour"], "inner")
        .withColumn("position", (F.col("start") + F.row_number().over(within) - 1).cast("long"))
        .drop("start")
    )


def time_series_folds(series: DataFrame, n_folds: int = 5) -> DataFrame:
    """Expanding-window folds: with t = N div (n_folds+1), fold i validates
    positions [N − (n_folds − i)·t, N − (n_folds − 1 − i)·t) and trains on all
    earlier ones. validate_fold is null for rows used only for training."""
    p = with_positions(series)
    t = F.floor(F.col("N") / F.lit(n_folds + 1))
    first_val = F.col("N") - F.lit(n_folds) * t
    fold = F.when((t > 0) & (F.col("position") >= first_val), F.floor((F.col("position") - first_val) / t))
    return p.withColumn("fold_t", t).withColumn("validate_fold", fold.cast("int"))


def encode_categories(series: DataFrame, columns: Sequence[str] = CODED_COLUMNS) -> DataFrame:
    """Code tables: per column, distinct values numbered 0… in code-point order.

    Each column has few distinct values (stations, vehicle types, cells of a
    bounded area), so one ordered window per column is cheap.
    """
    parts = [series.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct() for c in columns]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    w = Window.partitionBy("column_name").orderBy("value")
    return allv.where(F.col("value").isNotNull()).withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_codes(df: DataFrame, codes: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Adds ``mapping[col]`` code columns; values missing from the table get UNSEEN_CODE.

    Code tables are bounded by the number of stations, vehicle types and
    cells of the city box; their size is checked once and each per-column
    table is broadcast when it is within the bound.
    """
    small = checked_broadcast(codes) is not codes
    out = df
    for col, name in mapping.items():
        table = codes.where(F.col("column_name") == col).select(F.col("value").alias(col), F.col("code").alias(name))
        table = F.broadcast(table) if small else table
        out = out.join(table, col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(UNSEEN_CODE)))
    return out


CODE_MAPPING = {
    "police_station": "police_station_enc",
    "dominant_vehicle": "vehicle_type_enc",
    "cluster_id": "cluster_id_enc",
}


def forecast_features(series: DataFrame, codes: DataFrame | None = None, more: Sequence[str] = ()) -> DataFrame:
    """The eleven features and the target total_cis of every zone-hour; ``more`` names further columns to keep."""
    codes = codes if codes is not None else encode_categories(series)
    hs, hc = cyclical(F.col("hour"), 24)
    ds, dc = cyclical(F.col("dow"), 7)
    feats = (
        lag_features(series)
        .withColumn("hour_sin", hs)
        .withColumn("hour_cos", hc)
        .withColumn("dow_sin", ds)
        .withColumn("dow_cos", dc)
        .withColumn("is_monsoon", is_monsoon(F.col("date")))
        .transform(lambda d: apply_codes(d, codes, CODE_MAPPING))
    )
    return feats.select(*SERIES_KEYS, *FEATURES, "total_cis", *more)


def regression_metrics(pred: DataFrame, label: str = "total_cis", prediction: str = "prediction", by: str = "fold") -> DataFrame:
    """Per group: n, R², MAE and RMSE; R² null when the target is constant."""
    e = F.col(label) - F.col(prediction)
    agg = pred.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        F.col(by).cast("int").alias(by),
        "n",
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
        "mae",
        F.sqrt("mse").alias("rmse"),
    )
