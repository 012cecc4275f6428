"""Physical-plan checks: work stays in the JVM, scans read only the columns
a job uses, and filters on positions reach the Parquet scan."""

import pytest
from jobs import JOBS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["score_violations", "hotspot_zones", "station_summary", "offender_stats", "zone_hour_series",
     "forecast_features", "top_share", "zone_nearest_node", "distance_matrix"],
)
def test_no_python_in_plan(spark, tiny_dir, name):
    text = plan_text(JOBS[name](spark, tiny_dir))
    assert not any(node in text for node in PYTHON_NODES), name


def test_unused_columns_are_not_scanned(spark, tiny_dir):
    from curbwise.plans.cleaning_jobs import score_violations_job

    text = plan_text(score_violations_job(spark, tiny_dir))
    assert "ReadSchema" in text or "FileScan" in text
    for col in ("description", "closed_datetime", "action_taken_timestamp"):
        assert col not in text


def test_dedupe_reads_only_keys(spark, tiny_dir):
    from curbwise.plans.cleaning_jobs import dedupe_events_job

    text = plan_text(dedupe_events_job(spark, tiny_dir))
    for col in ("violation_type", "location", "police_station"):
        assert col not in text


def test_node_scope_is_pushed_to_scan(spark, tiny_dir):
    from curbwise.plans.network_jobs import road_network_scope_job

    box = {"lat_min": 12.9, "lat_max": 13.0, "lon_min": 77.5, "lon_max": 77.6}
    text = plan_text(road_network_scope_job(spark, tiny_dir, box))
    assert "PushedFilters" in text and "GreaterThanOrEqual(lat" in text
