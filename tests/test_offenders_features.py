"""Repeat-offender shares, folds and lag features on hand-built inputs."""

import datetime as dt


from curbwise.operators import features as X
from curbwise.operators import offenders as O


def vehicles(spark, totals_h):
    rows = [(f"v{i:03d}", 1, t, t / 100.0) for i, t in enumerate(totals_h)]
    return spark.createDataFrame(rows, "vehicle_number string, n_violations long, sum_h long, total_cis double")


def brute_share(totals, pct):
    n = len(totals) * pct // 100
    top = sorted(totals, reverse=True)[:n]
    return 0.0 if n == 0 else round(100.0 * sum(top) / sum(totals), 2)


def test_top_share_matches_brute_force_with_ties(spark):
    totals = [500] * 7 + [300] * 40 + [120, 60, 60, 60] * 30 + [15] * 53
    got = {r.pct: (r.n_top, r.cis_share) for r in O.top_share(vehicles(spark, totals)).collect()}
    for p in (1, 5, 10, 20):
        assert got[p] == (len(totals) * p // 100, brute_share(totals, p))


def test_top_one_percent_of_99_vehicles_is_zero(spark):
    got = {r.pct: r.cis_share for r in O.top_share(vehicles(spark, [100 + i for i in range(99)])).collect()}
    assert got[1] == 0.0 and got[5] > 0


def test_lorenz_points_never_decrease(spark):
    totals = [1000, 800, 50, 40, 30, 20, 10] * 20
    pts = sorted((r.x, r.y) for r in O.lorenz_curve(vehicles(spark, totals)).collect())
    assert [x for x, _ in pts] == [0, 1, 5, 10, 20, 50, 100]
    ys = [y for _, y in pts]
    assert ys == sorted(ys) and ys[0] == 0.0 and ys[-1] == 100.0


def test_approx_top_share_is_close(spark):
    totals = [(i * 7919) % 5000 + 60 for i in range(5000)]
    exact = {r.pct: r for r in O.top_share(vehicles(spark, totals)).collect()}
    approx = {r.pct: r for r in O.approx_top_share(vehicles(spark, totals)).collect()}
    for p in (1, 5, 10, 20):
        assert approx[p].n_top == exact[p].n_top
        assert abs(approx[p].cis_share - exact[p].cis_share) <= 0.5


def test_first_places_keep_input_order_and_null(spark):
    rows = [
        (1, "V", "p1", 100),
        (2, "V", None, 100),
        (3, "V", "p1", 100),
        (4, "V", "p2", 100),
        (5, "V", "p3", 100),
        (6, "V", "p4", 100),
        (7, "V", "p5", 100),
    ]
    df = spark.createDataFrame(rows, "row_id long, vehicle_number string, location string, cis_h long")
    r = O.offender_stats(df).first()
    assert r.zones_hit == ["p1", None, "p2", "p3", "p4"]
    assert (r.n_violations, r.total_cis) == (7, 7.0)


def series_rows(spark, keys):
    return spark.createDataFrame(
        [(c, d, h, "S", float(v)) for c, d, h, v in keys],
        "cluster_id string, date date, hour int, police_station string, total_cis double",
    )


def test_row_lag_skips_empty_hours(spark):
    d = dt.date(2026, 1, 5)
    s = series_rows(spark, [("c", d, 1, 4.0), ("c", d, 9, 6.0)])
    r = {x.hour: x.lag_1h_cis for x in X.lag_features(s).collect()}
    assert r == {1: 0.0, 9: 4.0}


def test_clock_lag_crosses_midnight(spark):
    d0, d1 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    s = series_rows(spark, [("c", d0, 23, 4.0), ("c", d1, 0, 6.0), ("c", d1, 23, 1.0)])
    r = {(x.date, x.hour): (x.lag_1h_cis, x.lag_24h_cis) for x in X.clock_lag_features(s).collect()}
    assert r[(d1, 0)] == (4.0, 0.0)
    assert r[(d1, 23)] == (0.0, 4.0)


def test_folds_of_twenty_rows(spark):
    d = dt.date(2026, 1, 5)
    s = series_rows(spark, [(f"c{i:02d}", d, 0, 1.0) for i in range(20)])
    f = X.time_series_folds(s).collect()
    sizes = {}
    for r in f:
        if r.validate_fold is not None:
            sizes.setdefault(r.validate_fold, []).append(r.position)
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(len(v) == 3 for v in sizes.values())
    assert [min(sizes[i]) for i in range(5)] == [5, 8, 11, 14, 17]
    assert sorted(r.position for r in f) == list(range(20))


def test_no_folds_when_too_few_rows(spark):
    d = dt.date(2026, 1, 5)
    s = series_rows(spark, [(f"c{i}", d, 0, 1.0) for i in range(5)])
    assert all(r.validate_fold is None for r in X.time_series_folds(s).collect())
