"""Tasks stay small as the input grows. Lines are made up for the tests."""

import pytest
from rows import frame, line

from curbwise import session
from curbwise.operators.cleaning import dedupe_events
from curbwise.plans import forecast_jobs, inputs, run_jobs
from curbwise.plans.inputs import ingested
from curbwise.streaming.jobs import merge_new_lines
from curbwise.streaming.tables import ScoredTables

SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.fixture
def restored(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_larger_inputs_get_more_tasks(spark, tmp_path, monkeypatch, restored):
    frame(spark, [line(k) for k in range(4000)]).coalesce(1).write.parquet(f"{tmp_path}/violations.parquet")
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 1000)
    rows = dedupe_events(ingested(spark, str(tmp_path)))
    assert int(spark.conf.get(SETTINGS[1])) > 20
    assert int(spark.conf.get(SETTINGS[0]).removesuffix("b")) <= session.READ_BYTES
    assert rows.count() == 4000
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 1 << 40)
    ingested(spark, str(tmp_path))
    assert int(spark.conf.get(SETTINGS[1])) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_zone_hours_are_worked_out_once_for_fit_and_prediction(spark, tmp_path, monkeypatch, restored):
    hours = [line(k, created_datetime=f"2026-01-{5 + k % 20:02d} {k % 24:02d}:00:00+00:00") for k in range(300)]
    frame(spark, hours).write.parquet(f"{tmp_path}/violations.parquet")
    calls = []
    monkeypatch.setattr(forecast_jobs, "scored", lambda *a, f=forecast_jobs.scored: calls.append(a) or f(*a))
    risk = forecast_jobs.predict_zone_hour_risk_job(spark, str(tmp_path))
    assert risk.count() == 120 and len(calls) == 1


def test_lines_are_scored_once_for_training_and_run_record(spark, tmp_path, monkeypatch, restored):
    hours = [line(k, created_datetime=f"2026-01-{5 + k % 20:02d} {k % 24:02d}:00:00+00:00") for k in range(300)]
    frame(spark, hours).write.parquet(f"{tmp_path}/violations.parquet")
    alone = run_jobs.run_summary_job(spark, str(tmp_path)).collect()
    calls = []
    monkeypatch.setattr(inputs, "scored_rows", lambda *a, f=inputs.scored_rows: calls.append(a) or f(*a))
    folds = forecast_jobs.forecast_training_job(spark, str(tmp_path), f"{tmp_path}/run")
    assert folds.count() == 5 and len(calls) == 1
    assert [tuple(r) for r in alone] == [
        tuple(r[c] for c in run_jobs.RUN_COLUMNS) for r in spark.read.json(f"{tmp_path}/run/run_summary").collect()
    ]


def test_merging_many_lines_takes_more_tasks(spark, tmp_path, monkeypatch, restored):
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 500)
    raw = frame(spark, [line(k) for k in range(200)])
    state = ScoredTables(spark, f"{tmp_path}/state")
    merge_new_lines(state, raw)
    assert int(spark.conf.get(SETTINGS[1])) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert state.scored_rows().count() == 200


def test_merged_lines_are_not_joined_into_large_tasks(spark, tmp_path, restored):
    spark.conf.set(SETTINGS[2], "64MB")
    raw = frame(spark, [line(k) for k in range(20)])
    merge_new_lines(ScoredTables(spark, f"{tmp_path}/state"), raw)
    assert int(spark.conf.get(SETTINGS[2]).removesuffix("b")) == session.SHUFFLE_BYTES
    spark.conf.set(SETTINGS[2], "1MB")
    session.use_bounded_tasks(raw)
    assert spark.conf.get(SETTINGS[2]) == "1MB"
