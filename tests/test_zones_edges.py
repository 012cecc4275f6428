"""Edge cases of zone qualification, modes, normalisation and ranking."""

from pyspark.sql import functions as F
from rows import frame, line

from curbwise.operators import cleaning as C
from curbwise.operators import zones as Z

# Points inside three distinct 150 m cells.
CELL_A = (12.9500, 77.5500)
CELL_B = (12.9700, 77.5700)
CELL_C = (12.9900, 77.5900)


def rows_in(cell, n, days, start_id, **kw):
    out = []
    for i in range(n):
        day = 5 + (i % days)
        out.append(
            line(
                start_id + i,
                latitude=cell[0],
                longitude=cell[1],
                created_datetime=f"2026-01-{day:02d} 08:{i:02d}:00+00:00",
                **kw,
            )
        )
    return out


def zones_of(spark, lines):
    return Z.hotspot_zones(C.scored_rows(C.ingest_violations(frame(spark, lines))))


def test_qualification_thresholds(spark):
    lines = rows_in(CELL_A, 10, 3, 0) + rows_in(CELL_B, 9, 3, 100) + rows_in(CELL_C, 10, 2, 200)
    z = zones_of(spark, lines).collect()
    assert len(z) == 1
    assert z[0].total_violations == 10 and z[0].n_days_active == 3


def test_single_zone_scores_zero_and_is_low(spark):
    r = zones_of(spark, rows_in(CELL_A, 10, 3, 0)).first()
    assert (r.EPI, r.priority_rank, r.priority_tier) == (0.0, 1, "Low")


def test_mode_ties_go_to_smallest_value(spark):
    stations = ["B", "A", "B", "A"] + ["C"] * 0
    lines = []
    for i, s in enumerate(stations * 3):
        lines += rows_in(CELL_A, 1, 1, i, police_station=s, location=None, junction_name=None, vehicle_type=None)
    lines = [tuple(x) for x in lines]
    scored = C.scored_rows(C.ingest_violations(frame(spark, lines)))
    m = Z.zone_modes(scored).first()
    assert m.dominant_police_station == "A"
    assert m.sample_location is None
    assert m.sample_junction == "No Junction"
    assert m.dominant_vehicle_type == "Unknown"


def test_tiers_follow_rank_share(spark):
    df = spark.createDataFrame([(f"c{i:02d}", float(100 - i)) for i in range(20)], "cluster_id string, EPI double")
    t = {r.cluster_id: (r.priority_rank, r.priority_tier) for r in Z.rank_zones(df).collect()}
    assert t["c00"] == (1, "Critical") and t["c01"] == (2, "Critical")
    assert t["c02"] == (3, "High") and t["c05"] == (6, "High")
    assert t["c06"] == (7, "Medium") and t["c11"] == (12, "Medium")
    assert t["c12"] == (13, "Low")


def test_rank_ties_break_by_cluster_id(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 7.0)], "cluster_id string, EPI double")
    assert [r.cluster_id for r in Z.rank_zones(df).orderBy("priority_rank").collect()] == ["c", "a", "b"]


def test_zone_table_properties(spark, small_dir):
    from curbwise.plans.zone_jobs import hotspot_zones_table

    z = hotspot_zones_table(spark, small_dir)
    n = z.count()
    ranks = sorted(r.priority_rank for r in z.select("priority_rank").collect())
    assert ranks == list(range(1, n + 1))
    bad = z.where((F.col("EPI") < 0) | (F.col("EPI") > 100) | (F.col("total_violations") < 10) | (F.col("n_days_active") < 3))
    assert bad.count() == 0


def test_exact_repeats_change_nothing(spark, tiny_dir):
    from curbwise.plans.inputs import ingested

    lines = ingested(spark, tiny_dir)
    doubled = lines.unionByName(lines.withColumn("row_id", F.col("row_id") + 10**12))
    a = sorted(map(tuple, Z.hotspot_zones(C.scored_rows(lines)).collect()))
    b = sorted(map(tuple, Z.hotspot_zones(C.scored_rows(doubled)).collect()))
    assert a == b


def test_repartitioned_input_gives_same_zones(spark, small_dir):
    from curbwise.plans.inputs import ingested

    lines = ingested(spark, small_dir)
    a = sorted(map(tuple, Z.hotspot_zones(C.scored_rows(lines)).collect()))
    b = sorted(map(tuple, Z.hotspot_zones(C.scored_rows(lines.repartition(13, "vehicle_number"))).collect()))
    assert a == b


def test_multi_resolution_at_150_m_equals_hotspot_zones(spark, small_dir):
    from curbwise.plans.zone_jobs import hotspot_zones_table, multi_resolution_zones_job

    cols = ["cluster_id", "total_violations", "n_days_active", "total_CIS", "EPI", "priority_rank", "priority_tier"]
    multi = multi_resolution_zones_job(spark, small_dir)
    at150 = sorted(map(tuple, multi.where(F.col("size_m") == 150).select(*cols).collect()))
    base = sorted(map(tuple, hotspot_zones_table(spark, small_dir).select(*cols).collect()))
    assert at150 == base
    assert sorted(r.size_m for r in multi.select("size_m").distinct().collect()) == [75, 150, 300]


def test_monthly_ranking_equals_ranking_of_that_month(spark, small_dir):
    from curbwise.plans.inputs import scored
    from curbwise.plans.zone_jobs import monthly_hotspot_zones_job

    cols = ["cluster_id", "total_violations", "n_days_active", "total_CIS", "EPI", "priority_rank", "priority_tier"]
    monthly = monthly_hotspot_zones_job(spark, small_dir)
    months = sorted(r.month for r in monthly.select("month").distinct().collect())
    rows = scored(spark, small_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    for m in months[:2]:
        got = sorted(map(tuple, monthly.where(F.col("month") == m).select(*cols).collect()))
        want = sorted(map(tuple, Z.hotspot_zones(rows.where(F.col("month") == m)).select(*cols).collect()))
        assert got == want


def test_zone_search(spark):
    rows = [(1, "Critical", "MG Road, Ward 3", "Upparpet"), (2, "High", None, "Mg Road East"), (3, "High", "Lake View", None), (4, "Low", "old mg ROAD", "X"), (5, "Low", None, None)]
    zones = spark.createDataFrame(rows, "priority_rank int, priority_tier string, sample_location string, dominant_police_station string")
    found = lambda **asked: [r.priority_rank for r in Z.search_zones(zones, **asked).collect()]
    assert found() == [1, 2, 3, 4, 5]
    assert found(text="mg road") == found(text="MG ROAD") == [1, 2, 4]
    assert found(text="mg road", tier="High") == [2]
    assert found(tier="High") == [2, 3]
    assert found(text="mg road", limit=2) == [1, 2]
    assert found(text="nowhere") == []
