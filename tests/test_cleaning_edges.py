"""Hand-built edge cases of cleaning, labels, times and scoring."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rows import frame, line

from curbwise.functions.labels import parse_labels
from curbwise.functions.times import time_weight_tenths
from curbwise.operators import cleaning as C


def scored_of(spark, lines):
    return C.scored_rows(C.ingest_violations(frame(spark, lines)))


@pytest.mark.parametrize(
    "labels,vehicle,hour,expected",
    [
        ("['DOUBLE PARKING']", "HGV", 8, 37.5),
        ("['PARKING ON FOOTPATH']", "SCOOTER", 23, 0.6),
        ("['NO PARKING', 'WRONG PARKING']", None, 12, 8.1),
        ("['PARKING ON FOOTPATH']", "UNLISTED TYPE", 12, 2.7),
    ],
)
def test_impact_score(spark, labels, vehicle, hour, expected):
    ts = f"2026-01-05 {hour:02d}:00:00+00:00"
    out = scored_of(spark, [line(1, violation_type=labels, vehicle_type=vehicle, created_datetime=ts)]).collect()
    assert [r.cis for r in out] == [expected]


def test_zero_weight_labels_are_dropped(spark):
    lines = [
        line(1, violation_type="['DEFECTIVE NUMBER PLATE']"),
        line(2, violation_type="['no parking']"),
        line(3, violation_type="['RIDER NOT WEARING HELMET', 'NO PARKING']"),
    ]
    assert [r.row_id for r in scored_of(spark, lines).collect()] == [3]


def test_time_weights(spark):
    hours = [6, 7, 10, 11, 16, 17, 19, 20, 22, 23, 0]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r.w for r in df.select(time_weight_tenths(F.col("h")).alias("w")).collect()]
    assert got == [6, 25, 25, 18, 18, 25, 25, 12, 12, 6, 6]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("'NO PARKING'", ["NO PARKING"]),
        ('"NO PARKING"', ["NO PARKING"]),
        ("  ['A', \"B\"]  ", ["A", "B"]),
        ("['A','A']", ["A", "A"]),
        ("['A',]", ["A"]),
        ("[ 'A' , 'B' , ]", ["A", "B"]),
        ("NO PARKING", []),
        ("[]", []),
        (None, []),
        ("('A', 'B')", []),
        ("['A'", []),
        ("'A', 'B'", []),
        ("['A'] junk", []),
    ],
)
def test_label_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_labels(F.col("t")).alias("l")).first().l == expected


def test_offset_times_and_calendar(spark):
    lines = [line(1, created_datetime="2024-01-01 02:00:00+05:30")]
    r = C.clean_violations(C.ingest_violations(frame(spark, lines))).first()
    assert r.created_ts == dt.datetime(2023, 12, 31, 20, 30)
    assert (r.date, r.hour, r.dow) == (dt.date(2023, 12, 31), 20, 6)


@pytest.mark.parametrize(
    "text", ["", "NaT", "not recorded", "0000-00-00 00:00:00", "31-12-2025 10:00", "2026-02-30 10:00:00+00:00", None]
)
def test_bad_times_are_null(spark, text):
    r = C.ingest_violations(frame(spark, [line(1, created_datetime=text)])).first()
    assert r.created_ts is None


def test_same_instant_other_offset_is_a_repeat(spark):
    lines = [
        line(1, created_datetime="2026-01-05 08:00:00+00:00", vehicle_number="X"),
        line(2, created_datetime="2026-01-05 13:30:00+05:30", vehicle_number="X"),
    ]
    assert [r.row_id for r in C.dedupe_events(C.ingest_violations(frame(spark, lines))).collect()] == [1]


def test_rejected_then_approved_twin_leaves_neither(spark):
    lines = [
        line(1, validation_status="rejected", vehicle_number="X"),
        line(2, validation_status="approved", vehicle_number="X"),
        line(3, validation_status=None, vehicle_number="Y"),
        line(4, validation_status="Rejected", vehicle_number="Z"),
    ]
    out = sorted(r.row_id for r in scored_of(spark, lines).collect())
    assert out == [3, 4]
    removed = dict(
        (r.row_id, r.reason) for r in C.removed_violations(C.ingest_violations(frame(spark, lines))).collect()
    )
    assert removed == {1: "invalid_status", 2: "duplicate"}


def test_null_keys_match_each_other(spark):
    lines = [
        line(1, latitude=None, vehicle_number=None),
        line(2, latitude=None, vehicle_number=None),
    ]
    assert [r.row_id for r in C.dedupe_events(C.ingest_violations(frame(spark, lines))).collect()] == [1]


def test_box_edges(spark):
    lines = [
        line(1, latitude=12.7, vehicle_number="a"),
        line(2, latitude=13.3, vehicle_number="b"),
        line(3, latitude=None, vehicle_number="c"),
        line(4, latitude=77.6, longitude=12.9, vehicle_number="d"),
        line(5, latitude=0.0, longitude=0.0, vehicle_number="e"),
    ]
    assert sorted(r.row_id for r in scored_of(spark, lines).collect()) == [1, 2]


def test_removed_and_scored_cover_every_line(spark, odd_dir):
    from curbwise.plans.inputs import ingested

    lines = ingested(spark, odd_dir)
    scored = C.scored_rows(lines).select("row_id")
    removed = C.removed_violations(lines).select("row_id")
    both = scored.unionByName(removed)
    assert both.count() == lines.count() == both.distinct().count()
