"""Forecasts, street distances, clusters, stays, trips and searches against plain versions.

Vehicles, places and times are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from statistics import NormalDist, mean, pstdev

import pytest
from pyspark.sql import functions as F

from curbwise.functions.geo import haversine_m
from curbwise.operators import daily_top, driving, traces, week_ahead, zone_search
from curbwise.operators import zones as Z
from curbwise.operators.clusters import significant_hotspots
from curbwise.plans import enforcement_jobs, zone_jobs

T0 = datetime(2026, 1, 5, tzinfo=timezone.utc)


def test_forecast_covers_all_hours_and_beats_the_mean(spark):
    rnd = random.Random(3)
    first, days = date(2026, 1, 5), 56
    busy = {"1_1": 9, "1_2": 18, "5_7": 22}
    rows = []
    for day in range(days):
        for cell, peak in busy.items():
            for hour in range(24):
                if rnd.random() < (0.7 if abs(hour - peak) < 2 else 0.02):
                    rows.append((cell, first + timedelta(day), hour, rnd.randrange(100, 900)))
    rows = [r for r in rows if r[:1] + r[2:3] != ("1_1", 3)]
    table = spark.createDataFrame(rows, "cluster_id string, date date, hour int, cis_h long")
    zones = spark.createDataFrame([("1_1", "A"), ("1_2", "A"), ("5_7", None)], "cluster_id string, dominant_police_station string")
    start = first + timedelta(days - 7)
    got = week_ahead.week_ahead_risk(table.where(F.col("date") < start), zones).collect()
    assert {(r["cluster_id"], r["date"], r["hour"]) for r in got} == {(c, start + timedelta(d), h) for c in busy for d in range(7) for h in range(24)}
    assert len(got) == 504 and all(r["predicted_cis"] >= 0 for r in got)
    true = defaultdict(float, {(c, d, h): s / 100 for c, d, h, s in rows})
    level = sum(s / 100 for _, d, _, s in rows if d < start) / (3 * 24 * (days - 7))
    error = lambda predict: mean((predict(r) - true[r["cluster_id"], r["date"], r["hour"]]) ** 2 for r in got)
    assert error(lambda r: r["predicted_cis"]) < 0.7 * error(lambda r: level)
    assert week_ahead.week_ahead_risk(table.limit(0), zones).count() == 0
    assert week_ahead.week_ahead_risk(table.where(F.col("date") == first), zones).where("predicted_cis >= 0").count() == 504


def plain_street_distances(stops, nodes, edges):
    ids = sorted(nodes)
    far = math.inf
    d = {(a, b): 0 if a == b else far for a in ids for b in ids}
    for _, a, b, m in edges:
        if a in nodes and b in nodes and m is not None and 0 <= m < far:
            d[a, b] = min(d[a, b], m)
    for k in ids:
        for a in ids:
            for b in ids:
                d[a, b] = min(d[a, b], d[a, k] + d[k, b])
    parts = {a: frozenset(b for b in ids if d[a, b] < far and d[b, a] < far) for a in ids}
    usable = max(parts.values(), key=lambda p: (len(p), -min(p)))
    return usable, d


def test_street_distances_equal_all_shortest_ways(spark, monkeypatch):
    monkeypatch.setattr(driving, "STOPS_PER_TASK", 3)
    rnd = random.Random(8)
    nodes = {k: (12.9 + rnd.random() / 50, 77.5 + rnd.random() / 50) for k in range(40)}
    edges = [(k, rnd.randrange(42), rnd.randrange(42), rnd.choice([None, -1.0, math.nan, math.inf, 0.0, *[rnd.random() * 900] * 12])) for k in range(95)]
    stops = [(f"z{k}", 12.9 + rnd.random() / 50, 77.5 + rnd.random() / 50) for k in range(8)] + [("far", 13.5, 77.0)]
    node_table = spark.createDataFrame([(k, *at) for k, at in nodes.items()], "node_id long, lat double, lon double")
    edge_table = spark.createDataFrame(edges, "edge_id long, src long, dst long, length_m double")
    stop_table = spark.createDataFrame(stops, "cluster_id string, centroid_lat double, centroid_lon double")
    usable, ways = plain_street_distances(stops, nodes, edges)
    assert 5 < len(usable) < 40
    pairs = stop_table.crossJoin(node_table.where(F.col("node_id").isin(*usable)))
    metres = haversine_m(F.col("centroid_lat"), F.col("centroid_lon"), F.col("lat"), F.col("lon"))
    access = {c: (b["node_id"], b["m"]) for c, b in pairs.groupBy("cluster_id").agg(F.min(F.struct(metres.alias("m"), "node_id"))).collect()}
    got = driving.street_distances(stop_table, node_table, edge_table).collect()
    assert len(got) == 81
    for a, b, m in got:
        assert m == pytest.approx(0 if a == b else access[a][1] + ways[access[a][0], access[b][0]] + access[b][1])
    assert driving.street_distances(stop_table, node_table.limit(0), edge_table).count() == 0
    assert driving.street_distances(stop_table.limit(0), node_table, edge_table).count() == 0


def test_largest_connected_part_of_random_graphs():
    rnd = random.Random(4)
    for n in (1, 2, 6, 12, 12, 12, 25):
        for _ in range(15):
            edges = [(0, rnd.randrange(n), rnd.randrange(n), 1.0) for _ in range(rnd.randrange(2 * n))]
            src, dst, m = ([e[k] for e in edges] for k in (1, 2, 3))
            found = driving.largest_connected(range(n), driving._graph(src, dst, m), driving._graph(dst, src, m))
            assert found == plain_street_distances([], set(range(n)), edges)[0]


def test_significant_hotspots_equal_a_plain_version(spark):
    rnd = random.Random(2)
    cells = {(i, j): round(rnd.choice([1, 1, 2, rnd.random() * 9]) + (60 if 3 <= i <= 6 and 3 <= j <= 6 else 0), 2) for i in range(20) for j in range(20) if rnd.random() < 0.8}
    order = sorted(cells.values())
    places = defaultdict(list)
    for k, v in enumerate(order, 1):
        places[v].append(k)
    r = {c: mean(places[v]) for c, v in cells.items()}
    n, m, d = len(r), mean(r.values()), pstdev(r.values())
    p = {}
    for i, j in cells:
        near = [r[i + a, j + b] for a in (-1, 0, 1) for b in (-1, 0, 1) if (i + a, j + b) in r]
        w = len(near)
        z = (sum(near) - w * m) / (d * math.sqrt((n * w - w * w) / (n - 1)))
        p[i, j] = (w, z, 1 - NormalDist().cdf(z))
    k = max((k for k in range(1, n + 1) if sum(x[2] <= 0.05 * k / n for x in p.values()) >= k), default=0)
    want = {f"{i}_{j}": (w, z, k > 0 and q <= 0.05 * k / n) for (i, j), (w, z, q) in p.items()}
    schema = "cluster_id string, total_CIS double"
    table = spark.createDataFrame([(f"{i}_{j}", float(v)) for (i, j), v in cells.items()], schema)
    got = significant_hotspots(table).collect()
    assert len(got) == n and 4 <= sum(r["is_significant"] for r in got) < 40
    assert all((r["n_cells"], r["is_significant"]) == want[r["cluster_id"]][::2] and r["z_score"] == pytest.approx(want[r["cluster_id"]][1]) for r in got)
    alone = significant_hotspots(spark.createDataFrame([("1_1", 5.0)], schema)).first()
    assert alone["z_score"] is None and not alone["is_significant"] and alone["n_cells"] == 1
    assert significant_hotspots(table.limit(0)).count() == 0


def test_stays_break_after_the_gap(spark):
    rnd = random.Random(6)
    rows = [(rnd.choice(["A", "a", "B", None]), rnd.choice(["1_1", "1_2"]), T0 + timedelta(hours=rnd.choice([0, 12, 24, 36.0002, 60, 72, 73, 200])), rnd.randrange(1, 900)) for _ in range(60)]
    want = []
    for key in {r[:2] for r in rows if r[0]}:
        stay = []
        for row in [*sorted((r for r in rows if r[:2] == key), key=lambda r: r[2]), None]:
            if stay and (row is None or row[2] - stay[-1][2] > timedelta(hours=12)):
                cis = [r[3] for r in stay]
                want.append((*key, stay[0][2], stay[-1][2], len(stay), max(cis) / 100, (sum(cis) - max(cis)) / 100))
                stay = []
            stay.append(row)
    table = spark.createDataFrame(rows, "vehicle_number string, cluster_id string, created_ts timestamp, cis_h long")
    utc = lambda t: t.astimezone(timezone.utc)
    assert sorted((v, c, utc(a), utc(b), *rest) for v, c, a, b, *rest in traces.parking_stays(table).collect()) == sorted(want)


def test_trips_faster_than_the_limit(spark):
    # At 120 km/h a car makes 1,000 m in 30 s; one degree of latitude is about 111,195 m.
    rows = [("A", 3, 0, 0.0), ("A", 1, 0, 0.001), ("A", 4, 30, 0.010), ("A", 5, 60, 0.021), ("B", 6, 0, 0.0), (None, 7, 0, 0.0), (None, 8, 0, 5.0), ("a", 9, 0, 5.0), ("B", 10, 0, 0.002)]
    table = spark.createDataFrame([(v, r, T0 + timedelta(seconds=s), 12.9 + lat, 77.5) for v, r, s, lat in rows], "vehicle_number string, row_id long, created_ts timestamp, latitude double, longitude double")
    assert sorted((r["from_row_id"], r["to_row_id"], r["seconds"], round(r["meters"])) for r in traces.impossible_trips(table).collect()) == [(4, 5, 30, 1223), (6, 10, 0, 222)]


def test_summaries_answer_any_period(spark, small_dir, tmp_path):
    rows = zone_jobs.scored(spark, small_dir).where("vehicle_number IS NOT NULL").select("vehicle_number", "date")
    daily_top.write_daily_summaries(rows, str(tmp_path / "s"))
    counted = Counter((r["date"], r["vehicle_number"]) for r in rows.collect())
    last = max(d for d, _ in counted)
    for first, end in ((last - timedelta(29), last), (last - timedelta(90), last - timedelta(40)), (date(2000, 1, 1), date(2001, 1, 1)), (date(2000, 1, 1), last)):
        want = Counter()
        for (d, v), n in counted.items():
            if first <= d <= end:
                want[v] += n
        got = enforcement_jobs.period_top_offenders_job(spark, "nowhere", first, end, str(tmp_path / "s")).collect()
        assert [r["n_violations"] for r in got] == [n for _, n in want.most_common(20)] and [r["rank"] for r in got] == list(range(1, len(got) + 1))
        assert all(want[r["vehicle_number"]] == r["n_violations"] for r in got)


def test_indexed_search_equals_reading_all_zones(spark, small_dir, tmp_path):
    zone_search.write_search_index(zone_jobs.hotspot_zones_table(spark, small_dir), str(tmp_path))
    zones = spark.read.parquet(str(tmp_path / "zones"))
    words = zones.orderBy("priority_rank").first()
    texts = ["", "a", "RO", "road", words["sample_location"][3:20].upper(), words["dominant_police_station"], "no such place", "%_", "aaaa", ", "]
    for text in texts:
        for tier, limit in (("all", 200), ("High", 5)):
            got = zone_jobs.search_zones_job(spark, "nowhere", text, tier, limit, index_dir=str(tmp_path)).collect()
            assert got == Z.search_zones(zones, text, tier, limit).collect()
    assert zone_jobs.top_critical_job(spark, "nowhere", zones_dir=str(tmp_path / "zones")).count() == 10 or zones.count() < 100
