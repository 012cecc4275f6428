"""Driving distances along the streets, one-way rules included.

The road graph of a city is bounded and small beside the detections, so a task
holds all of it and finds the shortest ways from some of the stops. What grows
is the number of stops, and they are spread over the tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.operators.spatial import nearest_node
from curbwise.session import new_output_dir, ship_package
from curbwise.sources.writers import write_table

# Stops whose ways one task finds, with a copy of the streets for each task.
STOPS_PER_TASK = 16

Graph = dict[int, list[tuple[int, float]]]


def drivable_streets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(src, dst, length_m): the shortest street between two known nodes, per direction."""
    known = nodes.select("node_id").distinct()
    usable = edges.where("length_m >= 0 AND length_m < double('Infinity')")
    for end in ("src", "dst"):
        usable = usable.join(known.withColumnRenamed("node_id", end), end, "left_semi")
    return usable.groupBy("src", "dst").agg(F.min("length_m").alias("length_m"))


def _graph(src: Iterable[int], dst: Iterable[int], length: Iterable[float]) -> Graph:
    out: Graph = defaultdict(list)
    for a, b, m in zip(src, dst, length):
        out[a].append((b, m))
    return out


def _reached(graph: Graph, start: int, allowed: set[int]) -> set[int]:
    seen, todo = {start}, [start]
    while todo:
        for b, _ in graph.get(todo.pop(), ()):
            if b in allowed and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def largest_connected(nodes: Iterable[int], graph: Graph, reverse: Graph) -> set[int]:
    """The largest set of nodes that can all reach each other; of equally large ones that with the smallest node.

    What a node reaches forwards and backwards is its own set. All other sets
    lie wholly in one of three parts: only ahead of it, only behind it, or
    neither; so each part is searched by itself.
    """
    best: set[int] = set()
    parts = [set(nodes)]
    while parts:
        part = parts.pop()
        if not part or len(part) < len(best):
            continue
        start = max(part, key=lambda n: (len(graph.get(n, ())) * len(reverse.get(n, ())), -n))
        ahead, behind = _reached(graph, start, part), _reached(reverse, start, part)
        own = ahead & behind
        if (len(own), -min(own)) > (len(best), -min(best, default=0)):
            best = own
        parts += [ahead - own, behind - own, part - ahead - behind]
    return best


def shortest_ways(graph: Graph, start: int, ends: set[int]) -> dict[int, float]:
    """Metres of the shortest way from ``start`` to each of ``ends`` that can be reached."""
    found: dict[int, float] = {}
    done: set[int] = set()
    queue = [(0.0, start)]
    while queue and len(found) < len(ends):
        metres, node = heappop(queue)
        if node in done:
            continue
        done.add(node)
        if node in ends:
            found[node] = metres
        for b, m in graph.get(node, ()):
            if b not in done:
                heappush(queue, (metres + m, b))
    return found


def drivable_nodes(nodes: DataFrame, streets: DataFrame) -> DataFrame:
    """The nodes of the largest part of the graph in which every node can reach every other."""

    def largest(_: tuple, ids: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        a, b, m = ways["src"].tolist(), ways["dst"].tolist(), ways["length_m"].tolist()
        return pd.DataFrame({"node_id": sorted(largest_connected(ids["node_id"].tolist(), _graph(a, b, m), _graph(b, a, m)))}, dtype="int64")

    city = F.lit(0).alias("city")
    kept = nodes.select(city, "node_id").groupBy("city").cogroup(streets.select(city, "*").groupBy("city")).applyInPandas(largest, "node_id long")
    return nodes.join(kept, "node_id", "left_semi")


def street_distances(stops: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(src_cluster, dst_cluster, meters) for every ordered pair of ``stops`` (cluster_id, centroid_lat, centroid_lon).

    A way leads from the stop to the nearest drivable node, along the streets
    and from the node nearest to the other stop. Without nodes there are no rows.
    """
    spark = stops.sparkSession
    ship_package(spark)
    out = new_output_dir(spark, "street_distances")
    streets = write_table(drivable_streets(nodes, edges), f"{out}/streets")
    usable = write_table(drivable_nodes(nodes, streets), f"{out}/nodes")
    near = write_table(nearest_node(stops, usable, "cluster_id", "centroid_lat", "centroid_lon"), f"{out}/access")
    tasks = -(-near.count() // STOPS_PER_TASK) or 1
    part = F.pmod(F.xxhash64("cluster_id"), F.lit(tasks)).alias("part")
    # Every task gets all streets and all stops, and starts from its own stops.
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))).alias("part")
    none = F.lit(None).cast("string").alias("cluster_id")
    graph = streets.select(everywhere, "src", "dst", "length_m", none).union(
        near.select(everywhere, "node_id", F.lit(None).cast("long"), "distance_m", "cluster_id")
    )

    def ways(_: tuple, own: pd.DataFrame, rest: pd.DataFrame) -> pd.DataFrame:
        stop = rest["cluster_id"].notna()
        roads, all_stops = rest[~stop], rest[stop]
        found = _graph(roads["src"].tolist(), roads["dst"].astype("int64").tolist(), roads["length_m"].tolist())
        return pd.DataFrame(_pairs(own, all_stops, found), columns=["src_cluster", "dst_cluster", "meters"])

    return near.select(part, "*").groupBy("part").cogroup(graph.groupBy("part")).applyInPandas(ways, "src_cluster string, dst_cluster string, meters double")


def _pairs(own: pd.DataFrame, stops: pd.DataFrame, graph: Graph) -> Iterator[tuple[str, str, float]]:
    ends = list(zip(stops["cluster_id"], stops["src"], stops["length_m"]))
    nodes = {node for _, node, _ in ends}
    for a, node, access in zip(own["cluster_id"], own["node_id"], own["distance_m"]):
        metres = shortest_ways(graph, node, nodes)
        for b, end, egress in ends:
            yield a, b, 0.0 if a == b else access + metres[end] + egress
