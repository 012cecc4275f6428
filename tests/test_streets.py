"""Nearest street segments against a comparison with all segments. Streets and places are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from curbwise.operators import streets

Y_M = 111_000.0
X_M = Y_M * math.cos(math.radians(13.0))


def plain_nearest(x, y, segments):
    best = None
    for a, b, ax, ay, bx, by in segments:
        dx, dy = bx - ax, by - ay
        along = max(0.0, min(1.0, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy or 1.0)))
        option = (round(math.hypot(x - ax - along * dx, y - ay - along * dy), 2), a, b)
        best = min(best or option, option)
    return best[1:] if best[0] <= streets.REACH_M else None


def test_each_point_is_compared_with_few_segments_and_finds_the_nearest(spark):
    rnd = random.Random(5)
    x0, y0, step = 77.6 * X_M, 12.95 * Y_M, 60.0
    at = {(i, j): (x0 + i * step + rnd.uniform(-15, 15), y0 + j * step + rnd.uniform(-15, 15)) for i in range(16) for j in range(16)}
    ends = [(p, (p[0] + di, p[1] + dj)) for p in at for di, dj in ((1, 0), (0, 1)) if (p[0] + di, p[1] + dj) in at]
    # A long road across all others, and a segment whose ends lie on one spot.
    segments = [(16 * p[0] + p[1], 16 * q[0] + q[1], *at[p], *at[q]) for p, q in ends] + [(900, 901, x0, y0, x0 + 900, y0 + 700), (902, 903, x0, y0, x0, y0)]
    table = spark.createDataFrame([(*s[:2], None, *s[2:]) for s in segments], "node_a long, node_b long, road_name string, ax double, ay double, bx double, by double")
    by_cell = streets.segments_by_cell(table).cache()
    assert by_cell.agg(F.avg(F.size("near"))).first()[0] < 40

    places = [(k, (y0 + rnd.uniform(-250, 1150)) / Y_M, (x0 + rnd.uniform(-250, 1150)) / X_M) for k in range(600)]
    points = spark.createDataFrame(places, "id long, latitude double, longitude double")
    got = {r["id"]: (r["node_a"], r["node_b"]) for r in streets.nearest_segments(points, by_cell, streets.REACH_M).collect()}
    expected = {k: plain_nearest(lon * X_M, lat * Y_M, segments) for k, lat, lon in places}
    assert None in expected.values()
    assert got == {k: s for k, s in expected.items() if s}
