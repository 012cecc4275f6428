"""Street segments of the road graph, and the impact of the detections along them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.operators.joins import checked_broadcast

# Positions in metres on a plane that touches the city's latitude.
_Y_M = 111_000.0
_X_M = _Y_M * math.cos(math.radians(13.0))
_CELL_M = 50.0
_HALF_DIAGONAL_M = _CELL_M * math.sqrt(0.5)
# Rows farther than this from any street belong to none.
REACH_M = 150.0


def street_segments(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per pair of different nodes joined by an edge, in either direction: node_a < node_b, road_name, ax, ay, bx, by.

    Edges with an end that isn't among the nodes are left out. road_name is
    the smallest name of the pair's edges, null if none has one.
    """
    pairs = edges.where("src <> dst").groupBy(F.least("src", "dst").alias("node_a"), F.greatest("src", "dst").alias("node_b"))
    named = pairs.agg(F.min("road_name").alias("road_name"))
    end = lambda e: nodes.select(F.col("node_id").alias(f"node_{e}"), (F.col("lon") * _X_M).alias(f"{e}x"), (F.col("lat") * _Y_M).alias(f"{e}y"))
    return named.join(end("a"), "node_a").join(end("b"), "node_b").select("node_a", "node_b", "road_name", "ax", "ay", "bx", "by")


def _distance(x: Column, y: Column, s: Column) -> Column:
    """Metres from a point to the straight stretch between a segment's ends."""
    dx, dy = s["bx"] - s["ax"], s["by"] - s["ay"]
    along = F.try_divide((x - s["ax"]) * dx + (y - s["ay"]) * dy, dx * dx + dy * dy)
    # greatest() skips the null of a segment whose ends lie on one spot.
    along = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - s["ax"] - along * dx, y - s["ay"] - along * dy)


def segments_by_cell(segments: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """(ci, cj, near): the segments that can be the nearest one, within ``reach_m``, of a point of each square cell.

    A point lies within half a diagonal of its cell's centre. So a segment that
    is farther from the centre than the nearest one by more than a whole
    diagonal is the nearest of no point in the cell.
    """
    reach_m += 0.01  # distances are rounded to centimetres
    cells = lambda a, b: F.sequence(*(F.floor(end / _CELL_M) for end in (F.least(a, b) - reach_m, F.greatest(a, b) + reach_m)))
    s = F.struct("node_a", "node_b", "ax", "ay", "bx", "by").alias("s")
    dealt = segments.select(s, F.explode(cells("ax", "bx")).alias("ci"), "ay", "by").select("s", "ci", F.explode(cells("ay", "by")).alias("cj"))
    centre = [(F.col(c) + 0.5) * _CELL_M for c in ("ci", "cj")]
    close = dealt.withColumn("d", _distance(*centre, F.col("s"))).where(F.col("d") <= reach_m + _HALF_DIAGONAL_M)
    found = close.groupBy("ci", "cj").agg(F.min("d").alias("least"), F.collect_list(F.struct("d", "s")).alias("close"))
    near = F.filter("close", lambda c: c["d"] <= F.col("least") + 2 * _HALF_DIAGONAL_M + 0.02)
    return found.select("ci", "cj", F.transform(near, lambda c: c["s"]).alias("near"))


def nearest_segments(points: DataFrame, by_cell: DataFrame, reach_m: float) -> DataFrame:
    """``points`` (latitude, longitude and more) with node_a and node_b of the nearest segment; points out of reach are left out.

    Distances count in whole centimetres; ties go to the smallest node ids.
    A cell holds the few streets around it, so each point is compared with
    those alone, in place.
    """
    x, y = F.col("longitude") * _X_M, F.col("latitude") * _Y_M
    placed = points.withColumn("ci", F.floor(x / _CELL_M)).withColumn("cj", F.floor(y / _CELL_M))
    option = lambda s: F.struct(F.round(_distance(x, y, s), 2).alias("d"), s["node_a"].alias("node_a"), s["node_b"].alias("node_b"))
    found = placed.join(checked_broadcast(by_cell), ["ci", "cj"]).withColumn("best", F.array_min(F.transform("near", option)))
    return found.where(F.col("best.d") <= reach_m).select(*points.columns, "best.node_a", "best.node_b")


def street_impact(scored: DataFrame, segments: DataFrame, by_cell: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """Rows and impact of every segment that is the nearest one of a scored row, ranked by impact."""
    rows = nearest_segments(scored.select("latitude", "longitude", "cis_h"), by_cell, reach_m)
    totals = rows.groupBy("node_a", "node_b").agg(F.count("*").alias("total_violations"), F.sum("cis_h").alias("sum_h"))
    # One row per street segment: as many as the city has, whatever the number of detections.
    rank = F.row_number().over(Window.orderBy(F.desc("sum_h"), "node_a", "node_b")).cast("long")
    return totals.join(segments.select("node_a", "node_b", "road_name"), ["node_a", "node_b"]).select(
        "node_a", "node_b", "road_name", "total_violations", (F.col("sum_h") / 100.0).alias("total_CIS"), rank.alias("impact_rank")
    )
