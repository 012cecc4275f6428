"""Chronic vehicles' cells, patrol effects and late review outcomes, against plain Python over the odd tables."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F
from rows import frame, line

from curbwise.operators import cleaning as C
from curbwise.operators import enforcement as E
from curbwise.operators import zones as Z
from curbwise.plans.enforcement_jobs import chronic_vehicle_zones_job, enforcement_displacement_job, enforcement_effect_job, patrol_coverage_job
from curbwise.plans.inputs import ingested
from curbwise.plans.zone_jobs import hotspot_zones_job, zone_rank_stability_job


def test_chronic_vehicles_cells(spark, odd_dir):
    count = Counter((r.vehicle_number, r.cluster_id) for r in C.scored_rows(ingested(spark, odd_dir)).collect() if r.vehicle_number is not None)
    cells = defaultdict(list)
    for (vehicle, cell), n in count.items():
        cells[vehicle].append((-n, cell))
    want = {(v, c, k + 1, -n) for v, found in cells.items() if -sum(n for n, _ in found) >= 3 for k, (n, c) in enumerate(sorted(found))}
    got = chronic_vehicle_zones_job(spark, odd_dir).collect()
    assert want and {tuple(r)[:4] for r in got} == want and len(got) == len(want)


def test_effect_of_patrols(spark, small_dir):
    daily, city = Counter(), Counter()
    for r in C.scored_rows(ingested(spark, small_dir)).select("cluster_id", "date", "cis_h").collect():
        daily[r.cluster_id, r.date] += r.cis_h
        city[r.date] += r.cis_h
    zones = {r.cluster_id for r in hotspot_zones_job(spark, small_dir).collect()}
    log = spark.read.parquet(f"{small_dir}/patrol_log.parquet").collect()
    visits = {(r.cluster_id, r.date) for r in log if r.cluster_id in zones and r.date and (r.minutes_on_site or 0) > 0}
    day = timedelta(days=1)
    want = {}
    for cell, date in visits:
        before, after = [date - k * day for k in range(1, 15)], [date + k * day for k in range(1, 15)]
        if before[-1] >= min(city) and after[-1] <= max(city) and not any((cell, d) in visits for d in before):
            b, a = (sum(daily[cell, d] for d in days) for days in (before, after))
            cb, ca = (sum(city[d] for d in days) for days in (before, after))
            want[cell, date] = (b / 1400, a / 1400, a / b if b else None, ca / cb if cb else None)
    got = {(r.cluster_id, r.patrol_date): tuple(r)[2:] for r in enforcement_effect_job(spark, small_dir).collect()}
    assert want and got.keys() == want.keys()
    for key, values in want.items():
        assert all((x is None) == (y is None) and (x is None or abs(x - y) < 1e-9) for x, y in zip(got[key], values))


def test_impact_around_patrolled_zones(spark, small_dir):
    daily = Counter()
    for r in C.scored_rows(ingested(spark, small_dir)).select("cluster_id", "date", "cis_h").collect():
        daily[r.cluster_id, r.date] += r.cis_h
    log = spark.read.parquet(f"{small_dir}/patrol_log.parquet").collect()
    visits = {(r.cluster_id, r.date) for r in log if r.date and (r.minutes_on_site or 0) > 0}
    day = timedelta(days=1)
    change = lambda cell, date: sum(daily[cell, date + k * day] - daily[cell, date - k * day] for k in range(1, 15))
    want = {}
    for cell, date in {(r.cluster_id, r.patrol_date) for r in enforcement_effect_job(spark, small_dir).collect()}:
        i, j = map(int, cell.split("_"))
        around = [f"{i + a}_{j + b}" for a in (-1, 0, 1) for b in (-1, 0, 1) if a or b]
        free = [c for c in around if not any((c, date + k * day) in visits for k in range(-14, 15))]
        want[cell, date] = (len(free), change(cell, date) / 100, sum(change(c, date) for c in free) / 100)
    got = enforcement_displacement_job(spark, small_dir).collect()
    assert want and {(r.cluster_id, r.patrol_date): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_patrol_time_beside_impact(spark, small_dir):
    impact, minutes, dates = Counter(), Counter(), defaultdict(list)
    for r in C.scored_rows(ingested(spark, small_dir)).select("cluster_id", "cis_h").collect():
        impact[r.cluster_id] += r.cis_h
    log = spark.read.parquet(f"{small_dir}/patrol_log.parquet").collect()
    for cell, date, _, spent in {(r.cluster_id.strip(" "), r.date, r.vehicle, r.minutes_on_site) for r in log if r.cluster_id and r.date and (r.minutes_on_site or 0) > 0}:
        minutes[cell] += spent
        dates[cell].append(date)
    tiers = {r.cluster_id: r.priority_tier for r in hotspot_zones_job(spark, small_dir).collect()}
    got = patrol_coverage_job(spark, small_dir).collect()
    assert {r.cluster_id for r in got} == impact.keys() | minutes.keys() and len(got) == len(impact.keys() | minutes.keys())
    for r in got:
        c = r.cluster_id
        assert tuple(r)[1:6] == (tiers.get(c), impact[c] / 100, len(dates[c]), minutes[c], max(dates[c], default=None))
        assert abs(r.cis_share - impact[c] / impact.total()) < 1e-12 and abs(r.minutes_share - minutes[c] / minutes.total()) < 1e-12


def test_ranks_without_single_weeks(spark, small_dir):
    rows = C.scored_rows(ingested(spark, small_dir)).withColumn("week", F.date_trunc("week", "date")).cache()
    weeks = [r.week for r in rows.select("week").distinct().collect()]
    got = {r.cluster_id: r for r in zone_rank_stability_job(spark, small_dir).collect()}
    assert {r.n_runs for r in got.values()} == {len(weeks)}
    # Every run is one more ranking of the city, so a few rows with few weeks are compared in full.
    some = rows.where(F.col("week").isin(*sorted(weeks)[:4])).cache()
    whole = {r.cluster_id: r for r in Z.hotspot_zones(some).collect()}
    runs = [{r.cluster_id: r for r in Z.hotspot_zones(some.where(F.col("week") != week)).collect()} for week in sorted(weeks)[:4]]
    for r in Z.zone_rank_stability(some, Z.hotspot_zones(some)).collect():
        found = [run[r.cluster_id] for run in runs if r.cluster_id in run]
        ranks = [x.priority_rank for x in found]
        assert (r.best_rank, r.worst_rank) == ((min(ranks), max(ranks)) if ranks else (None, None))
        assert r.same_tier_share == sum(x.priority_tier == whole[r.cluster_id].priority_tier for x in found) / 4 and r.n_runs == 4


def test_late_outcomes_change_a_detection(spark):
    # Made-up lines: three lines each for detections that are added, removed and left as they are.
    said = {"A": ["rejected", None, "approved"], "B": [None, "approved", "rejected"], "C": ["approved", "rejected", "approved"], "D": ["rejected", "Approved", None]}
    lines = [line(10 * k + n, vehicle_number=v, validation_status=s) for k, (v, all_said) in enumerate(said.items()) for n, s in enumerate(all_said)]
    got = {r.row_id: (r.change, r.outcome.row_id) for r in E.reviewed_detections(C.ingest_violations(frame(spark, lines))).collect() if r.outcome}
    assert got == {0: ("add", 2), 10: ("remove", 12), 20: (None, 22), 30: (None, 30)}
