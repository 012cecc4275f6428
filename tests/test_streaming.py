"""Streaming and batch-range ingest equal one run over all lines, for any files, order, restart and replay."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from rows import frame, line

from curbwise.operators import cleaning as C
from curbwise.operators import zones as Z
from curbwise.plans import report_jobs, zone_jobs
from curbwise.plans.inputs import ingested, violations_path
from curbwise.sources.violations import read_violations
from curbwise.streaming import jobs as S
from curbwise.streaming.state import LandedLines
from curbwise.streaming.tables import ScoredTables

STREAMED = {
    S.stream_zone_stats_job: zone_jobs.zone_stats_job,
    S.stream_station_summary_job: report_jobs.station_summary_job,
    S.stream_daily_trend_job: report_jobs.daily_trend_job,
    S.stream_hour_dow_heatmap_job: report_jobs.hour_dow_heatmap_job,
    S.stream_offender_stats_job: report_jobs.offender_stats_job,
}


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder_export(spark, odd_dir, tmp_path_factory):
    """The export as a folder of part files, the latest lines with the oldest file times."""
    home = tmp_path_factory.mktemp("export")
    path = str(home / "violations.parquet")
    read_violations(spark, violations_path(odd_dir)).repartitionByRange(4, F.desc("row_id")).write.parquet(path)
    for k, name in enumerate(sorted(n for n in os.listdir(path) if n.startswith("part-"))):
        os.utime(os.path.join(path, name), (10**9 + k, 10**9 + k))
    return str(home)


def test_one_file_and_a_folder_give_the_batch_result(spark, odd_dir, folder_export):
    want = rows_of(C.score_violations(ingested(spark, odd_dir)))
    assert want and rows_of(S.stream_scored_violations_job(spark, odd_dir)) == want
    assert rows_of(S.stream_scored_violations_job(spark, folder_export)) == want


@pytest.fixture(scope="module")
def streamed_batches(spark, folder_export, tmp_path_factory):
    """The work folder of a stream that took in the export file by file."""
    work = str(tmp_path_factory.mktemp("streamed"))
    state = S.run_scoring_stream(spark, folder_export, work, batch_bytes=1)
    assert state.committed(3) and not state.committed(4)
    return work


@pytest.mark.parametrize("streamed", STREAMED, ids=lambda job: job.__name__)
def test_reports_over_several_batches_equal_batch_reports(spark, folder_export, streamed_batches, streamed):
    assert rows_of(streamed(spark, folder_export, streamed_batches)) == rows_of(STREAMED[streamed](spark, folder_export))


def test_a_restarted_stream_reads_only_new_files(spark, odd_dir, folder_export, tmp_path):
    source, parts = tmp_path / "in", os.path.join(folder_export, "violations.parquet")
    source.mkdir()
    names = sorted(n for n in os.listdir(parts) if n.startswith("part-"))
    for batch, some in enumerate((names[:2], names[2:])):
        for name in some:
            shutil.copy(os.path.join(parts, name), source / f"violations-{name}")
        state = S.run_scoring_stream(spark, str(source), str(tmp_path / "work"))
        assert state.committed(batch) and not state.committed(batch + 1)
    assert rows_of(state.scored_rows().select(*C.SCORED_COLUMNS)) == rows_of(C.score_violations(ingested(spark, odd_dir)))


def test_merge_equals_one_run(spark, odd_dir):
    assert rows_of(S.incremental_violation_merge_job(spark, odd_dir)) == rows_of(C.score_violations(ingested(spark, odd_dir)))


def test_twins_replays_and_corrected_lines(spark, tmp_path):
    state = LandedLines(spark, str(tmp_path))
    assert state.scored_rows().count() == 0
    # Made-up lines: the approved twin comes before the rejected first line.
    assert state.add(frame(spark, [line(3, validation_status="approved", vehicle_number="X"), line(2, vehicle_number="Y")]), 0)
    assert not state.add(frame(spark, [line(9, vehicle_number="W")]), 0)
    assert state.add(frame(spark, [line(1, validation_status="rejected", vehicle_number="X")]), 1)
    ids = lambda: sorted(r.row_id for r in state.scored_rows(upsert=True).collect())
    assert ids() == [2]
    # A corrected line 1 leaves line 3 the first of its detection.
    state.add(frame(spark, [line(1, vehicle_number="Z")]), 2)
    assert ids() == [1, 2, 3]


def test_an_attempt_without_its_commit_counts_for_nothing(spark, tmp_path, monkeypatch):
    state = LandedLines(spark, str(tmp_path))
    state.add(frame(spark, [line(1)]), 0)
    with monkeypatch.context() as m:
        m.setattr(LandedLines, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            state.add(frame(spark, [line(2, vehicle_number="Q")]), 1)
    assert state.lines().count() == 1
    assert state.add(frame(spark, [line(2, vehicle_number="Q")]), 1)
    assert state.lines().count() == 2


def test_merge_takes_in_lines_added_since_its_last_run(spark, small_dir, odd_dir, tmp_path):
    raw = read_violations(spark, violations_path(odd_dir))
    cut = raw.approxQuantile("row_id", [0.5], 0.01)[0]
    raw.where(F.col("row_id") < cut).write.parquet(str(tmp_path / "half" / "violations.parquet"))
    work = str(tmp_path / "work")
    half = rows_of(S.incremental_violation_merge_job(spark, str(tmp_path / "half"), 2, work))
    assert half == rows_of(C.score_violations(ingested(spark, str(tmp_path / "half"))))
    want = rows_of(C.score_violations(ingested(spark, odd_dir)))
    for _ in range(2):
        assert rows_of(S.incremental_violation_merge_job(spark, odd_dir, 3, work)) == want != half
    ranges = [(c["first_row_id"], c["last_row_id"]) for c in ScoredTables(spark, f"{work}/state").commits()]
    assert len(ranges) == 5 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_late_first_lines_take_back_rows_and_cells(spark, tmp_path):
    state = ScoredTables(spark, str(tmp_path))
    assert state.scored_rows().count() == state.cell_profiles().count() == state.hotspot_zones().count() == 0
    # Made-up lines: later batches bring the first line of detections X, Y and Z.
    batches = [
        [line(5, vehicle_number="X"), line(6, vehicle_number="Y", vehicle_type="HGV"), line(7, vehicle_number="Z", latitude=12.99), line(8, vehicle_number=None)],
        [line(1, vehicle_number="X", validation_status="rejected"), line(2, vehicle_number="Y", location="2, Side Road"), line(9, vehicle_number=None)],
        [line(3, vehicle_number="Z", latitude=12.99, violation_type="[]"), line(4, vehicle_number="Q", created_datetime="2026-01-06 08:00:00+00:00")],
        [line(10, created_datetime="not recorded")],
    ]
    lines = []
    for k, batch in enumerate(batches):
        assert state.add(frame(spark, batch), k) and not state.add(frame(spark, batch), k)
        lines += batch
        scored = C.scored_rows(C.ingest_violations(frame(spark, lines)))
        assert rows_of(state.scored_rows().select(*C.SCORED_COLUMNS)) == rows_of(scored.select(*C.SCORED_COLUMNS))
        assert rows_of(state.cell_profiles()) == rows_of(Z.zone_profile(scored).select(*Z.ZONE_STATS_COLUMNS, *Z.MODE_DEFAULTS))


def test_daily_refresh_reports_tier_changes_once(spark, small_dir, tmp_path):
    raw = ingested(spark, small_dir)
    start = raw.where(F.to_date("created_ts") == raw.agg(F.max(F.to_date("created_ts"))).first()[0]).agg(F.min("row_id")).first()[0]
    before, after = (Z.hotspot_zones(C.scored_rows(lines)) for lines in (raw.where(F.col("row_id") < start), raw))
    tiers = [{r["cluster_id"]: (r["priority_tier"], r["priority_rank"]) for r in zones.collect()} for zones in (before, after)]
    none = (None, None)
    want = {c: (*tiers[0].get(c, none), *tiers[1].get(c, none)) for c in {*tiers[0], *tiers[1]} if tiers[0].get(c, none)[0] != tiers[1].get(c, none)[0]}
    got = S.daily_refresh_job(spark, small_dir, str(tmp_path)).collect()
    assert {r["cluster_id"]: tuple(r)[1:5] for r in got} == want
    added = C.scored_rows(raw).where(F.col("row_id") >= start).groupBy("cluster_id").agg(F.count("*"), F.sum("cis_h") / 100).collect()
    added = {c: (n, cis) for c, n, cis in added}
    assert all(tuple(r)[5:] == added.get(r["cluster_id"], (0, 0.0)) for r in got)
    assert rows_of(S.daily_refresh_job(spark, small_dir, str(tmp_path))) == sorted(map(str, got))
    assert len(ScoredTables(spark, f"{tmp_path}/state").commits()) == 2
