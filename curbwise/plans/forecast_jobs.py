"""Jobs of the zone-hour forecasting path: series, lags, folds, codes,
features, baseline metrics, training and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators import features as X
from curbwise.operators import forecast as M
from curbwise.operators.week_ahead import week_ahead_risk
from curbwise.operators.zones import hotspot_zones
from curbwise.plans.inputs import scored, scored_table
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_document, write_table


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.zone_hour_series(scored(spark, data_dir))


def zone_hour_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_table(spark, data_dir)


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.lag_features(series_table(spark, data_dir)).select(*X.SERIES_KEYS, "lag_1h_cis", "lag_24h_cis")


def lag_features_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.clock_lag_features(series_table(spark, data_dir)).select(*X.SERIES_KEYS, "lag_1h_cis", "lag_24h_cis")


def time_series_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.time_series_folds(series_table(spark, data_dir)).select(*X.SERIES_KEYS, "position", "validate_fold")


def encode_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.encode_categories(series_table(spark, data_dir))


def forecast_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    series = write_table(series_table(spark, data_dir), new_output_dir(spark, "zone_hour_series"))
    return X.forecast_features(series)


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold accuracy of predicting each zone-hour by its previous-row lag."""
    series = write_table(series_table(spark, data_dir), new_output_dir(spark, "zone_hour_series"))
    # The first fold needs the lags of rows before it, so rows are dropped only after the features are made.
    valid = X.forecast_features(X.time_series_folds(series), X.encode_categories(series), ["validate_fold"]).where("validate_fold IS NOT NULL")
    pred = valid.select(F.col("validate_fold").alias("fold"), "total_cis", F.col("lag_1h_cis").alias("prediction"))
    return X.regression_metrics(pred).select("fold", "n", "r2", "mae", "rmse")


def training_set(rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Features of the scored ``rows`` with fold positions, and the code tables,
    both written once under ``out`` so that the six forest fits read a stored table."""
    series = write_table(X.zone_hour_series(rows), f"{out}/series")
    codes = write_table(X.encode_categories(series), f"{out}/codes_table")
    folded = X.forecast_features(X.time_series_folds(series), codes, ["position", "fold_t", "N", "validate_fold"])
    table = write_table(folded, f"{out}/features")
    return table, codes


def train_forecaster(rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Trains on the scored ``rows`` and returns the fold metrics and code tables.

    Writes under ``out``: five chronological folds' accuracy, the forecaster
    refitted on all rows with its code tables, the metric summary and the
    feature importances. Without scored rows there is no forecaster to save.
    """
    table, codes = training_set(rows, out)
    metrics, model = M.cross_validate(table, refit=True)
    folds = write_table(metrics, f"{out}/folds")
    write_document(M.metrics_summary(folds), f"{out}/metrics")
    if model:
        M.save_forecaster(model, codes, f"{out}/forecaster")
        write_table(M.feature_importances(model, rows.sparkSession), f"{out}/importances")
    return folds, codes


def forecast_training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trained and saved forecaster's accuracy per fold."""
    out = out_dir or new_output_dir(spark, "forecast_training")
    rows = scored_table(spark, data_dir)
    folds, _ = train_forecaster(rows, out)
    # The run record sits next to the model metrics it describes.
    from curbwise.plans.run_jobs import run_summary_job

    run_summary_job(spark, data_dir, out, hotspot_zones(rows))
    return folds


def forecast_feature_importances_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Importances of the forest refitted on all zone-hours."""
    out = out_dir or new_output_dir(spark, "forecast_importances")
    table, _ = training_set(scored(spark, data_dir), out)
    return M.feature_importances(M.fit_forecaster(table), spark)


def predict_zone_hour_risk_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Scores every zone-hour with a saved forecaster and its code tables.

    ``model_dir`` is the ``forecaster`` folder written by ``forecast_training``;
    without one, the forecaster is fitted on all zone-hours and saved first.
    """
    if model_dir is None:
        # The zone-hours are stored for the fit and scored from there.
        out = out_dir or new_output_dir(spark, "forecast_model")
        table, codes = training_set(scored(spark, data_dir), out)
        model_dir = f"{out}/forecaster"
        M.save_forecaster(M.fit_forecaster(table), codes, model_dir)
        series = spark.read.parquet(f"{out}/series")
    else:
        series = series_table(spark, data_dir)
    model, saved_codes = M.load_forecaster(spark, model_dir)
    feats = X.forecast_features(series, saved_codes)
    return M.predict_risk(model, feats)


def week_ahead_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected impact of every hotspot zone for each hour of the week after the last scored date."""
    rows = scored_table(spark, data_dir)
    zones = write_table(hotspot_zones(rows), new_output_dir(spark, "forecast_zones"))
    return week_ahead_risk(rows, zones)
