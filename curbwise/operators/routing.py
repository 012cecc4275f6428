"""Patrol planning: closed tours from a depot over a small set of stops.

Each group (the whole city, a station, or a station and day) gets its own
plan, computed exactly on an executor with ``applyInPandas``: groups are
independent, so they plan in parallel across the cluster. A group has at
most ``max_stops`` stops (the top-k stops are the input by design), which
keeps the exact search small: the shortest closed tour of every subset of
stops by dynamic programming over subsets (Held and Karp, 1962), then the
best assignment of subsets to vehicles.

Objective: sum of tour lengths + span_cost × longest tour, each tour at most
``max_tour_m`` metres, every stop visited once, vehicles may stay idle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwise.session import ship_package

EARTH_RADIUS_M = 6371000.0
# A group plans exactly over at most this many stops (depot included).
MAX_STOPS = 12


def haversine_matrix(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Whole-metre great-circle distances between all stops of one group."""
    p = np.radians(lat)[:, None]
    q = np.radians(lat)[None, :]
    dphi = q - p
    dl = np.radians(lon)[None, :] - np.radians(lon)[:, None]
    h = np.sin(dphi / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(dl / 2) ** 2
    d = 2 * EARTH_RADIUS_M * np.arctan2(np.sqrt(h), np.sqrt(1 - h))
    d = np.floor(d).astype(np.int64)
    np.fill_diagonal(d, 0)
    return d


def subset_tours(dist: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest closed tour from stop 0 through every subset of stops 1…m.

    Returns (length per subset mask, parent table, last stop per mask) for
    the m non-depot stops; the empty subset has length 0. The dynamic
    programme runs layer by layer over subset size, vectorised over every
    subset of the layer and every (last, next) stop pair.
    """
    n = dist.shape[0]
    m = n - 1
    full = 1 << m
    inf = np.iinfo(np.int64).max // 4
    inner = dist[1:, 1:]
    dp = np.full((full, m), inf, dtype=np.int64)
    parent = np.full((full, m), -1, dtype=np.int64)
    bits = 1 << np.arange(m)
    dp[bits, np.arange(m)] = dist[0, 1:]
    masks = np.arange(full)
    popcount = np.array([bin(x).count("1") for x in range(full)])
    for size in range(1, m):
        layer = masks[popcount == size]
        row = dp[layer]
        cand = np.where(row[:, :, None] >= inf, inf, row[:, :, None] + inner[None, :, :])
        best_j = cand.argmin(axis=1)
        best = np.take_along_axis(cand, best_j[:, None, :], axis=1)[:, 0, :]
        free = (layer[:, None] & bits[None, :]) == 0
        li, kk = np.nonzero(free & (best < inf))
        targets = layer[li] | bits[kk]
        # Each (target, k) pair is reached from exactly one layer mask, so
        # plain assignment keeps the minimum over its predecessors.
        dp[targets, kk] = best[li, kk]
        parent[targets, kk] = best_j[li, kk]
    totals = np.where(dp >= inf, inf, dp + dist[1:, 0][None, :])
    last = totals.argmin(axis=1)
    tour = totals[masks, last]
    tour[0] = 0
    return tour, parent, last


def tour_order(mask: int, parent: np.ndarray, last: np.ndarray) -> list[int]:
    """Visiting order (stop indexes 1…m) of the best tour over ``mask``."""
    seq = []
    cur, j = mask, int(last[mask]) if mask else -1
    while j >= 0:
        seq.append(j + 1)
        pj = int(parent[cur, j])
        cur ^= 1 << j
        j = pj
    return seq[::-1]


def best_split(tour: np.ndarray, m: int, vehicles: int, max_tour_m: int, span_cost: int):
    """Best assignment of the m stops to ``vehicles`` tours; None if infeasible.

    Enumerates every way to give each stop to one vehicle (idle vehicles
    allowed) as disjoint subset masks, vectorised with NumPy.
    """
    full = (1 << m) - 1
    feasible = np.nonzero(tour <= max_tour_m)[0]
    # Masks of the first vehicles - 1 tours, pairwise disjoint; the last
    # vehicle takes the remaining stops.
    chosen_parts = np.zeros((1, 0), dtype=np.int64)
    used = np.zeros(1, dtype=np.int64)
    for _ in range(vehicles - 1):
        a = np.repeat(np.arange(len(used)), len(feasible))
        b = np.tile(feasible, len(used))
        ok = (used[a] & b) == 0
        chosen_parts = np.concatenate([chosen_parts[a[ok]], b[ok][:, None]], axis=1)
        used = used[a[ok]] | b[ok]
    rest = full ^ used
    ok = tour[rest] <= max_tour_m
    if not ok.any():
        return None
    chosen = np.concatenate([chosen_parts[ok], rest[ok][:, None]], axis=1)
    lengths = tour[chosen]
    cost = lengths.sum(axis=1) + span_cost * lengths.max(axis=1)
    best = int(np.argmin(cost))
    return int(cost[best]), [int(x) for x in chosen[best]]


def street_matrix(stops: pd.DataFrame) -> np.ndarray:
    """Whole-metre driving distances from each stop (row) to each other one, from the column ``metres_to``."""
    ways = [{p["dst_cluster"]: p["meters"] for p in pairs} for pairs in stops["metres_to"]]
    return np.array([[0 if a == b else round(way[b]) for b in stops["cluster_id"]] for a, way in zip(stops["cluster_id"], ways)], dtype=np.int64)


def plan_group(stops: pd.DataFrame, vehicles: int, max_tour_m: int, span_cost: int) -> list[tuple[int, int, int, int]]:
    """(vehicle, stop, stop index, tour length) rows of one group's plan.

    ``stops`` is ordered with the depot first. Distances are great circles
    unless the stops bring their own.
    """
    if "metres_to" in stops:
        dist = street_matrix(stops)
    else:
        dist = haversine_matrix(stops["lat"].to_numpy(dtype=float), stops["lon"].to_numpy(dtype=float))
    m = len(stops) - 1
    tour, parent, last = subset_tours(dist)
    found = best_split(tour, m, vehicles, max_tour_m, span_cost)
    if found is None:
        return []
    _, parts = found
    orders = {p: tour_order(p, parent, last) for p in parts}
    # Canonical order: busy vehicles first, by their first stop.
    parts = sorted(parts, key=lambda p: (p == 0, orders[p][0] if p else math.inf))
    rows = []
    for v, p in enumerate(parts):
        rows.append((v, 0, 0, int(tour[p])))
        for s, idx in enumerate(orders[p], start=1):
            rows.append((v, s, idx, int(tour[p])))
    return rows


PLAN_FIELDS = [
    T.StructField("vehicle", T.IntegerType()),
    T.StructField("stop", T.IntegerType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("epi", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("tour_m", T.LongType()),
]


def plan_routes(
    stops: DataFrame,
    by: Sequence[str] = (),
    order: str = "stop_rank",
    vehicles: int = 3,
    max_tour_m: int = 100000,
    span_cost: int = 100,
    min_stops: int = 5,
    distances: DataFrame | None = None,
) -> DataFrame:
    """Plans every group's tours; groups with too few stops or no feasible
    plan give no rows.

    ``stops`` needs the group columns, ``order`` (the depot has the smallest
    value), cluster_id, centroid_lat, centroid_lon, EPI and sample_location.
    Output: group columns, vehicle, stop, cluster_id, lat, lon, epi,
    location (first 50 characters) and tour_m (the vehicle's closed tour).
    ``distances`` (src_cluster, dst_cluster, meters) are driven instead of
    great circles; both directions of each pair of stops are needed.
    """
    ship_package(stops.sparkSession)
    grp = list(by)
    schema = T.StructType([stops.schema[c] for c in grp] + PLAN_FIELDS) if grp else T.StructType(PLAN_FIELDS)
    prepared = stops.select(
        *grp,
        F.col(order).alias("_order"),
        "cluster_id",
        F.col("centroid_lat").alias("lat"),
        F.col("centroid_lon").alias("lon"),
        F.col("EPI").cast("double").alias("epi"),
        F.substring("sample_location", 1, 50).alias("location"),
    )
    if distances is not None:
        prepared = prepared.join(_ways_between(stops, distances, grp), [*grp, "cluster_id"])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order").reset_index(drop=True)
        if len(pdf) > MAX_STOPS:
            raise ValueError(f"a patrol group has {len(pdf)} stops; at most {MAX_STOPS} are planned exactly")
        rows = plan_group(pdf, vehicles, max_tour_m, span_cost)
        out = []
        for v, s, idx, length in rows:
            rec = {c: pdf.at[0, c] for c in grp}
            rec.update(
                vehicle=v,
                stop=s,
                cluster_id=pdf.at[idx, "cluster_id"],
                lat=float(pdf.at[idx, "lat"]),
                lon=float(pdf.at[idx, "lon"]),
                epi=float(pdf.at[idx, "epi"]),
                location=pdf.at[idx, "location"],
                tour_m=length,
            )
            out.append(rec)
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    keyed = prepared if grp else prepared.withColumn("_all", F.lit(0))
    keys = grp if grp else ["_all"]
    # Groups with too few stops are dropped in Spark, before any Python runs.
    keyed = keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(
        F.col("_n") >= min_stops
    ).drop("_n")
    if not grp:
        def solve_all(pdf: pd.DataFrame) -> pd.DataFrame:
            return solve(pdf.drop(columns=["_all"]))

        return keyed.groupBy(*keys).applyInPandas(solve_all, schema)
    # Solving is CPU-bound while the input is tiny, so size-based partition
    # coalescing would put every group in one task: spread groups over a
    # fixed number of partitions instead (the grouping reuses it).
    parts = max(1, stops.sparkSession.sparkContext.defaultParallelism * 2)
    return keyed.repartition(parts, *keys).groupBy(*keys).applyInPandas(solve, schema)


def _ways_between(stops: DataFrame, distances: DataFrame, grp: list[str]) -> DataFrame:
    """For each stop its distances to the stops of its own group."""
    others = stops.select(*grp, F.col("cluster_id").alias("dst_cluster"))
    ways = stops.select(*grp, F.col("cluster_id").alias("src_cluster")).join(distances, "src_cluster").join(others, [*grp, "dst_cluster"])
    pairs = F.collect_list(F.struct("dst_cluster", "meters")).alias("metres_to")
    return ways.groupBy(*grp, F.col("src_cluster").alias("cluster_id")).agg(pairs)


def plan_days(active: DataFrame, stops: DataFrame) -> DataFrame:
    """Each station's tours of each day, over the stops that were active on it.

    ``active`` has police_station, date and cluster_id; ``stops`` is a
    station's ranked stops (station_rank) as :func:`plan_routes` needs them.
    A stop belongs to one station. Days with the same stops share one plan,
    so the work grows with the different sets of stops and not with the days.
    """
    days = active.groupBy("police_station", "date").agg(F.array_join(F.array_sort(F.collect_set("cluster_id")), ",").alias("stop_set"))
    sets = days.select("stop_set").distinct().withColumn("cluster_id", F.explode(F.split("stop_set", ",")))
    plan = plan_routes(sets.join(stops, "cluster_id"), ["stop_set"], order="station_rank")
    return days.join(plan, "stop_set").drop("stop_set")


def route_summary(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stops per vehicle (depot included) and its closed tour length."""
    return plan.groupBy(*by, "vehicle").agg(F.count(F.lit(1)).alias("n_stops"), F.max("tour_m").alias("tour_m"))


def route_objective(plan: DataFrame, by: Sequence[str] = (), span_cost: int = 100) -> DataFrame:
    """Total distance, longest tour and objective of each group's plan."""
    per = route_summary(plan, by)
    return per.groupBy(*by).agg(
        F.sum("tour_m").alias("total_m"),
        F.max("tour_m").alias("longest_m"),
        (F.sum("tour_m") + F.lit(span_cost) * F.max("tour_m")).alias("objective"),
    )
