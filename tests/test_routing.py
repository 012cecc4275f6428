"""Patrol plans: the optimum by brute force, feasibility, grouping, and the patrol jobs."""

import itertools

import numpy as np
import pytest

from curbwise.operators import routing as RT
from curbwise.plans import network_jobs, zone_jobs

LAT_STEP = 0.0013513513513513514
LON_STEP = 0.0013868974429640426
# Eight made-up stops (grid cells), depot first.
CELLS = [f"{9600 + 37 * k % 90}_{55930 + 53 * k % 110}" for k in range(8)]


def best_objective(dist, vehicles=3, max_tour_m=100000, span_cost=100):
    """Least total length + span_cost × longest tour over all assignments and orders; None if no plan keeps the limit."""
    n = len(dist)
    closed = lambda order: sum(dist[a][b] for a, b in zip((0, *order), (*order, 0)))
    tour = {some: min(map(closed, itertools.permutations(some))) if some else 0 for k in range(n) for some in itertools.combinations(range(1, n), k)}
    best = None
    for assign in itertools.product(range(vehicles), repeat=n - 1):
        lengths = [tour[tuple(i + 1 for i in range(n - 1) if assign[i] == v)] for v in range(vehicles)]
        if max(lengths) <= max_tour_m:
            cost = sum(lengths) + span_cost * max(lengths)
            best = cost if best is None else min(best, cost)
    return best


def cell_matrix(cells):
    i, j = (np.array([int(c.split("_")[k]) for c in cells]) for k in (0, 1))
    return RT.haversine_matrix((i + 0.5) * LAT_STEP, (j + 0.5) * LON_STEP)


BEST = best_objective(cell_matrix(CELLS))


def stops_frame(spark, cells, group=None):
    rows = []
    for rank, c in enumerate(cells, start=1):
        i, j = (int(x) for x in c.split("_"))
        rows.append((group, rank, c, (i + 0.5) * LAT_STEP, (j + 0.5) * LON_STEP, 50.0, "Some Road, Ward " + c))
    return spark.createDataFrame(
        rows, "grp string, stop_rank int, cluster_id string, centroid_lat double, centroid_lon double, EPI double, sample_location string"
    )


def test_known_optimum(spark):
    plan = RT.plan_routes(stops_frame(spark, CELLS).drop("grp"))
    obj = RT.route_objective(plan).first()
    assert obj.objective == BEST
    rows = plan.collect()
    visited = [r.cluster_id for r in rows if r.stop > 0]
    assert sorted(visited) == sorted(CELLS[1:])
    assert all(r.cluster_id == CELLS[0] for r in rows if r.stop == 0)
    assert max(r.tour_m for r in rows) <= 100000


def test_too_few_stops_give_no_rows(spark):
    assert RT.plan_routes(stops_frame(spark, CELLS[:4]).drop("grp")).count() == 0


def test_groups_plan_independently(spark):
    df = stops_frame(spark, CELLS, "g1").unionByName(stops_frame(spark, CELLS[:6], "g2")).unionByName(
        stops_frame(spark, CELLS[:3], "g3")
    )
    obj = {r.grp: r.objective for r in RT.route_objective(RT.plan_routes(df, ["grp"]), ["grp"]).collect()}
    assert set(obj) == {"g1", "g2"} and obj["g1"] == BEST


def test_days_plan_their_active_stops(spark):
    tops = stops_frame(spark, CELLS[:7], "s").withColumnRenamed("stop_rank", "station_rank").drop("grp")
    active = {"mon": CELLS[:7], "tue": CELLS[1:7], "wed": CELLS[:4], "thu": CELLS[:7]}
    rows = [(None if day == "thu" else "s", day, c) for day, cells in active.items() for c in cells]
    plan = RT.plan_days(spark.createDataFrame(rows, "police_station string, date string, cluster_id string"), tops)
    got = {}
    for r in plan.collect():
        got.setdefault((r.police_station, r.date), set()).add((r.vehicle, r.stop, r.cluster_id, r.tour_m))
    assert set(got) == {("s", "mon"), ("s", "tue"), (None, "thu")}
    for (_, day), stops in got.items():
        alone = RT.plan_routes(stops_frame(spark, active[day]).drop("grp")).collect()
        assert stops == {(r.vehicle, r.stop, r.cluster_id, r.tour_m) for r in alone}
        assert {c for _, s, c, _ in stops if s == 0} == {active[day][0]}


def test_infeasible_cap_gives_no_rows(spark):
    assert RT.plan_routes(stops_frame(spark, CELLS).drop("grp"), max_tour_m=1000).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_solver_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = 7
    lat, lon = 12.9 + rng.random(n) * 0.2, 77.5 + rng.random(n) * 0.2
    d = RT.haversine_matrix(lat, lon)
    tour, _, _ = RT.subset_tours(d)
    got = RT.best_split(tour, n - 1, 3, 40000, 100)
    best = best_objective(d, max_tour_m=40000)
    assert (got is None and best is None) or got[0] == best


def test_plans_along_one_way_streets(spark):
    rng = np.random.default_rng(5)
    cells = CELLS[:6]
    metres = rng.integers(500, 9000, (6, 6))
    np.fill_diagonal(metres, 0)
    ways = [(a, b, float(metres[i, j])) for i, a in enumerate(cells) for j, b in enumerate(cells)] + [(cells[0], "elsewhere", 1.0)]
    distances = spark.createDataFrame(ways, "src_cluster string, dst_cluster string, meters double")
    both = stops_frame(spark, cells, "g1").unionByName(stops_frame(spark, cells[::-1], "g2"))
    got = RT.route_objective(RT.plan_routes(both, ["grp"], distances=distances), ["grp"]).collect()
    turned = metres[::-1, ::-1]
    assert {r.grp: r.objective for r in got} == {"g1": best_objective(metres), "g2": best_objective(turned)}


def check_plan(rows, stops):
    """Each vehicle starts from the best stop; every other stop is visited once, in a tour of the stated length."""
    cells = [s["cluster_id"] for s in stops]
    dist = RT.haversine_matrix(*(np.array([s[c] for s in stops]) for c in ("centroid_lat", "centroid_lon")))
    tours = {}
    for r in sorted(rows, key=lambda r: (r["vehicle"], r["stop"])):
        tours.setdefault(r["vehicle"], []).append(cells.index(r["cluster_id"]))
    assert all(t[0] == 0 for t in tours.values()) and sorted(x for t in tours.values() for x in t[1:]) == list(range(1, len(cells)))
    lengths = {v: int(sum(dist[a][b] for a, b in zip(t, t[1:] + t[:1]))) for v, t in tours.items()}
    assert max(lengths.values()) <= 100000
    return {v: (len(tours[v]), lengths[v]) for v in tours}


def test_patrol_jobs_visit_the_top_zones(spark, small_dir):
    stops = [r.asDict() for r in zone_jobs.top_critical_job(spark, small_dir).orderBy("stop_rank").collect()]
    tours = check_plan(network_jobs.patrol_routes_job(spark, small_dir).collect(), stops)
    assert {r["vehicle"]: (r["n_stops"], r["tour_m"]) for r in network_jobs.route_summary_job(spark, small_dir).collect()} == tours


def test_each_station_visits_its_own_zones(spark, small_dir):
    stations = {}
    for r in zone_jobs.station_top_critical_job(spark, small_dir).orderBy("station_rank").collect():
        stations.setdefault(r["dominant_police_station"], []).append(r.asDict())
    plans = {}
    for r in network_jobs.station_patrol_routes_job(spark, small_dir).collect():
        plans.setdefault(r["police_station"], []).append(r)
    assert set(plans) == {s for s, stops in stations.items() if len(stops) >= 5}
    for station, rows in plans.items():
        check_plan(rows, stations[station])


def test_week_plan_follows_the_forecast(spark, small_dir, tmp_path):
    rows = network_jobs.week_patrol_plan_job(spark, small_dir, f"file://{tmp_path}/out").collect()
    daily = {}
    for r in spark.read.parquet(str(tmp_path / "out" / "forecast")).collect():
        daily.setdefault(r["date"], {}).setdefault(r["cluster_id"], []).append(r["predicted_cis"])
    assert {r["date"] for r in rows} == set(daily) and len(daily) == 7
    for day, zones in daily.items():
        best = sorted(zones, key=lambda c: (-round(sum(zones[c]), 9), c))[:10]
        of_day = [r for r in rows if r["date"] == day]
        assert {r["cluster_id"] for r in of_day} == set(best) and {r["cluster_id"] for r in of_day if r["stop"] == 0} == {best[0]}
    document = spark.read.json(str(tmp_path / "out" / "document")).first()["days"]
    assert len(document) == 7 and all(d["objective"] == d["total_m"] + 100 * d["longest_m"] and d["routes"] for d in document)
