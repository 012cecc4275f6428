"""Totals are conserved across reports, and the one-run report job writes
every output."""

from pyspark.sql import functions as F

from curbwise.operators import reports as R
from curbwise.plans.inputs import scored


def test_totals_are_conserved(spark, small_dir):
    rows = scored(spark, small_dir).cache()
    n = rows.count()
    total_h = rows.agg(F.sum("cis_h")).first()[0]
    daily = R.daily_trend(rows).agg(F.sum("total_CIS"), F.sum("violation_count")).first()
    assert round(daily[0] * 100) == total_h and daily[1] == n
    heat = R.hour_dow_heatmap(rows)
    heat_total = heat.select(sum(F.col(f"h{h}") for h in range(24)).alias("s")).agg(F.sum("s")).first()[0]
    assert round(heat_total * 100) == total_h and heat.count() == 7
    st = R.station_summary(rows).agg(F.sum("total_violations"), F.sum("total_CIS")).first()
    no_station = rows.where(F.col("police_station").isNull()).agg(F.count(F.lit(1)), F.sum("cis_h")).first()
    assert st[0] + no_station[0] == n
    assert round(st[1] * 100) + (no_station[1] or 0) == total_h
    vb = R.vehicle_breakdown(rows).agg(F.sum("count")).first()[0]
    assert vb + rows.where(F.col("vehicle_type").isNull()).count() == n
    lb = R.violation_breakdown(rows).agg(F.sum("count")).first()[0]
    assert lb == rows.agg(F.sum(F.size("labels"))).first()[0]
    tb = R.time_bucket_profile(rows).agg(F.sum("n_rows"), F.sum("total_cis")).first()
    assert tb[0] == n and round(tb[1] * 100) == total_h
    hp = R.hourly_totals(rows)
    assert hp.count() == 24
    rows.unpersist()


def test_report_run_writes_every_output(spark, tiny_dir):
    from curbwise.plans.run_jobs import violation_reports_job

    out = {r.report: r.n_rows for r in violation_reports_job(spark, tiny_dir).collect()}
    for name in (
        "station_summary",
        "violation_breakdown",
        "vehicle_breakdown",
        "daily_trend",
        "hour_dow_heatmap",
        "hourly_profile",
        "time_bucket_profile",
        "tier_summary",
        "priority_zones",
        "deterrence_scenarios",
        "offender_report",
        "run_summary",
    ):
        assert name in out
    assert out["hourly_profile"] == 24 and out["time_bucket_profile"] == 5 and out["offender_report"] == 1
