"""Builds small raw violation tables for tests.

Vehicle numbers, stations and addresses here are made up for the tests.
"""

from curbwise.sources.violations import VIOLATIONS_SCHEMA

FIELDS = [f.name for f in VIOLATIONS_SCHEMA.fields]


def line(row_id, **kw):
    base = dict(
        row_id=row_id,
        latitude=12.95,
        longitude=77.55,
        created_datetime="2026-01-05 08:00:00+00:00",
        modified_datetime=None,
        vehicle_number=f"V{row_id}",
        vehicle_type="CAR",
        violation_type="['WRONG PARKING']",
        validation_status=None,
        police_station="Station A",
        location="1, Main Road, Ward 1",
        junction_name=None,
        description=None,
        closed_datetime=None,
        action_taken_timestamp=None,
    )
    base.update(kw)
    return tuple(base[f] for f in FIELDS)


def frame(spark, lines):
    return spark.createDataFrame(lines, VIOLATIONS_SCHEMA)
