"""Zone-hour impact forecaster: a regression forest trained on chronological folds.

The dominant vehicle type of a zone-hour comes from the hour being predicted
and empty hours have no rows, so this measures how well impact is explained
by place, time and recent history rather than being a true forecast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwise.operators.features import FEATURES, SERIES_KEYS, regression_metrics


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 50
    max_depth: int = 10
    min_rows_per_leaf: int = 20
    seed: int = 42
    # Numeric codes are used as ordered features; bins must exceed the number
    # of distinct values of any split candidate that matters, and 32 is the
    # MLlib default.
    max_bins: int = 32


# Zone-hours up to which the forests of a validation are fitted at the same time.
TOGETHER_ROWS = 2_000_000


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def forest(params: ForestParams = ForestParams()) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="total_cis",
        predictionCol="prediction",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        featureSubsetStrategy="all",
        maxBins=params.max_bins,
        seed=params.seed,
        # Larger node batches and cached node ids mean fewer passes over the
        # data per tree level; they do not change the fitted trees.
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )


def fit_forecaster(features: DataFrame, params: ForestParams = ForestParams()) -> RandomForestRegressionModel:
    return forest(params).fit(assembler().transform(features))


def predict_risk(model: RandomForestRegressionModel, features: DataFrame) -> DataFrame:
    """Expected CIS per zone-hour."""
    out = model.transform(assembler().transform(features))
    return out.select(*SERIES_KEYS, F.col("prediction").alias("predicted_cis"))


def cross_validate(
    folded: DataFrame, n_folds: int = 5, params: ForestParams = ForestParams(), refit: bool = False
):
    """Fits one forest per fold on the rows before its validation block and
    scores it on that block; with ``refit`` also fits on all rows.

    ``folded`` holds the features, position, fold_t, N and validate_fold (see
    ``time_series_folds``). The fits are independent Spark jobs, so they are
    submitted concurrently from a small thread pool and share the cluster.
    Above TOGETHER_ROWS zone-hours they run one after another: each fills the
    cluster alone, and keeps its own copy of the rows in memory.
    Returns the per-fold metrics, and the refitted model when ``refit`` (None
    without rows).
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = folded.sparkSession
    vec = assembler().transform(folded).cache()
    first = vec.select("N", "fold_t").limit(1).collect()
    t = first[0]["fold_t"] if first else 0
    n_all = first[0]["N"] if first else 0

    def fold(i: int) -> DataFrame:
        start = n_all - (n_folds - i) * t
        model = forest(params).fit(vec.where(F.col("position") < start))
        scored = model.transform(vec.where(F.col("validate_fold") == i)).withColumn("fold", F.lit(i))
        m = regression_metrics(scored).withColumn("n_train", F.lit(start).cast("long"))
        return spark.createDataFrame(m.collect(), m.schema)

    refit_now = refit and bool(first)
    tasks = list(range(n_folds)) if t else []
    at_once = len(tasks) + int(refit_now) if n_all <= TOGETHER_ROWS else 1
    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        final = pool.submit(lambda: forest(params).fit(vec)) if refit_now else None
        parts = list(pool.map(fold, tasks))
        model = final.result() if final is not None else None
    vec.unpersist()
    if parts:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out = out.select("fold", "n_train", F.col("n").alias("n_validate"), "r2", "mae", "rmse")
    else:
        out = spark.createDataFrame([], "fold int, n_train bigint, n_validate bigint, r2 double, mae double, rmse double")
    return (out, model) if refit else out


def metrics_summary(folds: DataFrame) -> DataFrame:
    """Mean R², MAE and RMSE over folds and the population SD of R² and MAE."""
    return folds.agg(
        F.avg("r2").alias("mean_r2"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.stddev_pop("r2").alias("std_r2"),
        F.stddev_pop("mae").alias("std_mae"),
    )


def feature_importances(model: RandomForestRegressionModel, spark: SparkSession) -> DataFrame:
    """Importance of each feature (share of impurity reduction), 4 places."""
    imp = model.featureImportances.toArray().tolist()
    rows = [(name, round(float(v), 4)) for name, v in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double")


def save_forecaster(model: RandomForestRegressionModel, codes: DataFrame, path: str) -> None:
    """Saves the model under ``<path>/model`` and the code tables under ``<path>/codes``."""
    model.write().save(f"{path}/model")
    codes.write.parquet(f"{path}/codes")


def load_forecaster(spark: SparkSession, path: str) -> tuple[RandomForestRegressionModel, DataFrame]:
    return RandomForestRegressionModel.load(f"{path}/model"), spark.read.parquet(f"{path}/codes")
