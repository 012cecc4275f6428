"""Forecaster checks on planted signal, approximations and nearest node."""

import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from curbwise.operators import approx as A
from curbwise.operators import features as X
from curbwise.operators import forecast as M
from curbwise.operators import spatial as SP


def planted(spark, n_days=30):
    """Zone-hour series whose impact depends on the cell and the hour (made up for the test)."""
    rows = []
    rng = np.random.default_rng(3)
    import datetime as dt

    for d in range(n_days):
        date = dt.date(2026, 1, 1) + dt.timedelta(days=d)
        for c in range(6):
            for h in (2, 8, 9, 14, 18, 22):
                base = (c + 1) * (3.0 if 7 <= h <= 10 or 17 <= h <= 19 else 1.0)
                rows.append((f"c{c}", date, h, "S1" if c < 3 else "S2", float(round(base + rng.normal(0, 0.3), 2)), 1, "CAR"))
    df = spark.createDataFrame(
        rows, "cluster_id string, date date, hour int, police_station string, total_cis double, violation_count long, dominant_vehicle string"
    )
    return df.withColumn("dow", F.weekday("date")).withColumn("is_weekend", (F.col("dow") >= 5).cast("int"))


def test_forest_beats_constant_and_reloads(spark):
    series = planted(spark)
    codes = X.encode_categories(series)
    feats = X.forecast_features(series, codes)
    folds = X.time_series_folds(series).select(*X.SERIES_KEYS, "position", "fold_t", "N", "validate_fold")
    table = feats.join(folds, list(X.SERIES_KEYS)).cache()
    cv = M.cross_validate(table).collect()
    assert len(cv) == 5
    assert sum(r.r2 for r in cv) / 5 > 0.5
    model = M.fit_forecaster(table)
    imp = M.feature_importances(model, spark).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 0.001 and all(r.importance >= 0 for r in imp)
    path = tempfile.mkdtemp(prefix="curbwise-model-") + "/m"
    M.save_forecaster(model, codes, path)
    loaded, saved_codes = M.load_forecaster(spark, path)
    a = sorted(map(tuple, M.predict_risk(model, feats).collect()))
    b = sorted(map(tuple, M.predict_risk(loaded, X.forecast_features(series, saved_codes)).collect()))
    assert a == b
    lo, hi = series.agg(F.min("total_cis"), F.max("total_cis")).first()
    assert all(lo - 1e-9 <= r[-1] <= hi + 1e-9 for r in a)


def test_forests_of_many_zone_hours_are_fitted_one_after_another(spark, monkeypatch):
    table = X.forecast_features(X.time_series_folds(planted(spark)), more=["position", "fold_t", "N", "validate_fold"]).cache()
    params = M.ForestParams(num_trees=2, max_depth=2)
    running, most = [], []

    class Watched:
        def __init__(self, forest):
            self.forest = forest

        def fit(self, rows):
            running.append(1)
            most.append(len(running))
            try:
                return self.forest.fit(rows)
            finally:
                running.pop()

    monkeypatch.setattr(M, "forest", lambda p, f=M.forest: Watched(f(p)))
    together = M.cross_validate(table, params=params, refit=True)[0].collect()
    assert max(most) > 1
    most.clear()
    monkeypatch.setattr(M, "TOGETHER_ROWS", 100)
    apart = M.cross_validate(table, params=params, refit=True)[0].collect()
    assert most == [1] * 6 and [r.n_train for r in apart] == [r.n_train for r in together]
    assert all(abs(a.r2 - b.r2) < 1e-9 for a, b in zip(apart, together))


def test_approx_distinct_and_quantiles(spark):
    rows = [(f"z{i % 3}", f"v{i % (50 + 400 * (i % 3))}", float(i % 97) / 10) for i in range(30000)]
    df = spark.createDataFrame(rows, "cluster_id string, vehicle_number string, cis double")
    exact = {r.cluster_id: r.n for r in df.groupBy("cluster_id").agg(F.count_distinct("vehicle_number").alias("n")).collect()}
    for r in A.approx_distinct(df, ["cluster_id"], "vehicle_number").collect():
        assert abs(r.approx_unique_vehicles - exact[r.cluster_id]) <= max(3, 0.05 * exact[r.cluster_id])
    vals = sorted(x[2] for x in rows)
    n = len(vals)
    for r in A.approx_quantiles(df, "cis").collect():
        lo = vals.index(r.value)
        hi = n - 1 - vals[::-1].index(r.value)
        assert lo - 0.01 * n <= r.q * n <= hi + 1 + 0.01 * n
        assert r.n_rows == n


def haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_nearest_node_equals_brute_force(spark, tiny_dir):
    nodes = spark.read.parquet(f"{tiny_dir}/road_nodes.parquet")
    pts = [("near", 12.95, 77.58), ("edge", 12.881, 77.501), ("far", 13.25, 77.85), ("farther", 12.2, 78.4), ("west", 12.97, 70.0), ("swapped", 77.6, 12.9)]
    points = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {r.id: (r.node_id, r.distance_m) for r in SP.nearest_node(points, nodes, "id", "lat", "lon").collect()}
    all_nodes = [(r.node_id, r.lat, r.lon) for r in nodes.collect()]
    for pid, la, lo in pts:
        best = min((haversine(la, lo, a, b), nid) for nid, a, b in all_nodes)
        assert got[pid][0] == best[1]
        assert abs(got[pid][1] - best[0]) < 1e-6


def test_node_degree_counts_directed_edges(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0)], "node_id long, lat double, lon double")
    edges = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 3, 3), (5, 1, 99)], "edge_id long, src long, dst long")
    got = {r.node_id: (r.out_degree, r.in_degree, r.degree) for r in SP.node_degree(nodes, edges).collect()}
    assert got == {1: (3, 1, 4), 2: (1, 2, 3), 3: (1, 1, 2)}


def test_approx_zone_vehicles_within_bound(spark, small_dir):
    from curbwise.plans.report_jobs import approx_zone_unique_vehicles_job
    from curbwise.plans.zone_jobs import zone_stats_job

    exact = {r.cluster_id: r.n_unique_vehicles for r in zone_stats_job(spark, small_dir).collect()}
    for r in approx_zone_unique_vehicles_job(spark, small_dir).collect():
        e = exact[r.cluster_id]
        assert abs(r.approx_unique_vehicles - e) <= max(3, 0.05 * e)


def test_training_output_is_reused_for_prediction(spark, tiny_dir):
    from curbwise.plans.forecast_jobs import forecast_training_job, predict_zone_hour_risk_job, series_table

    out = tempfile.mkdtemp(prefix="curbwise-train-") + "/run"
    folds = forecast_training_job(spark, tiny_dir, out).collect()
    assert len(folds) in (0, 5)
    pred = predict_zone_hour_risk_job(spark, tiny_dir, model_dir=f"{out}/forecaster")
    assert pred.count() == series_table(spark, tiny_dir).count()
    import os

    assert os.path.isdir(f"{out}/metrics") and os.path.isdir(f"{out}/run_summary")
