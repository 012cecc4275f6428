"""Road-graph operators: scoping to a box, node degree, nearest node and
great-circle distances between stops."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwise.config import EARTH_RADIUS_M
from curbwise.functions.geo import haversine_m
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_table


def network_scope(zones: DataFrame, k: int = 50, pad: float = 0.005) -> DataFrame:
    """Box of the ``k`` best-ranked zone centres, widened by ``pad`` degrees."""
    top = zones.orderBy("priority_rank").limit(k)
    return top.agg(
        (F.min("centroid_lat") - pad).alias("lat_min"),
        (F.max("centroid_lat") + pad).alias("lat_max"),
        (F.min("centroid_lon") - pad).alias("lon_min"),
        (F.max("centroid_lon") + pad).alias("lon_max"),
    )


def nodes_in_box(nodes: DataFrame, box) -> DataFrame:
    """Nodes inside an inclusive box given as literals (pushed to the scan)."""
    return nodes.where(
        F.col("lat").between(box["lat_min"], box["lat_max"]) & F.col("lon").between(box["lon_min"], box["lon_max"])
    )


def scope_edges(edges: DataFrame, scoped_nodes: DataFrame) -> DataFrame:
    """Edges with both ends among the scoped nodes, with both end positions."""
    src = scoped_nodes.select(F.col("node_id").alias("src"), F.col("lat").alias("src_lat"), F.col("lon").alias("src_lon"))
    dst = scoped_nodes.select(F.col("node_id").alias("dst"), F.col("lat").alias("dst_lat"), F.col("lon").alias("dst_lon"))
    return edges.join(src, "src", "inner").join(dst, "dst", "inner").select(
        "edge_id", "src", "dst", "src_lat", "src_lon", "dst_lat", "dst_lon"
    )


def node_degree(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """out-, in- and total degree of every node (parallel edges each count,
    a self-loop adds one to both); edge ends missing from ``nodes`` are ignored."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    deg = ends.groupBy("node_id").agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"))
    out = nodes.select("node_id").join(deg, "node_id", "left").fillna(0, subset=["out_degree", "in_degree"])
    return out.withColumn("degree", F.col("out_degree") + F.col("in_degree"))


def _distance_lower_bound(ring: float, gap_lat: Column, gap_lon: Column, shrink: Column) -> Column:
    """Smallest great-circle distance from a point to any node further than
    ``ring`` degrees, in latitude or longitude, from the nearest place of the
    nodes' box. The point lies ``gap_lat`` and ``gap_lon`` degrees outside that
    box; ``shrink`` is the least product of the cosines of both latitudes."""

    def chord(lat: Column, lon: Column) -> Column:
        half = lambda c: F.sin(F.radians(F.least(c, F.lit(180.0))) / 2)
        return F.pow(half(lat), 2) + shrink * F.pow(half(lon), 2)

    return 2 * EARTH_RADIUS_M * F.sqrt(F.least(chord(gap_lat + ring, gap_lon), chord(gap_lat, gap_lon + ring)))


def nearest_node(
    points: DataFrame,
    nodes: DataFrame,
    key: str,
    lat: str,
    lon: str,
    cell_deg: float = 0.005,
) -> DataFrame:
    """Exact nearest node (great-circle, ties to the smaller node_id) of each point.

    Nodes are bucketed into square cells. Each point starts from the place of
    the nodes' box that is nearest to it, itself if it is inside. In round r
    it is joined with the nodes of the (2r+1)² cells around that place; a match
    is accepted when no node outside that block can be closer, or when the
    block covers every node. Unmatched points go to the next round with r
    doubled, so there is no distance limit, and a point far outside the box
    meets only the nodes along its edge.
    Returns key, node_id, distance_m (points without any node are absent).
    """
    cells = nodes.select(
        "node_id",
        F.col("lat").alias("n_lat"),
        F.col("lon").alias("n_lon"),
        F.floor(F.col("lat") / cell_deg).cast("long").alias("ci"),
        F.floor(F.col("lon") / cell_deg).cast("long").alias("cj"),
    )
    ext = cells.agg(
        F.min("ci").alias("ci0"),
        F.max("ci").alias("ci1"),
        F.min("cj").alias("cj0"),
        F.max("cj").alias("cj1"),
        F.max(F.abs("n_lat")).alias("lat_abs"),
        *[end(f"n_{c}").alias(f"{c}{k}") for c in ("lat", "lon") for k, end in enumerate((F.min, F.max))],
    ).first()
    if ext is None or ext["ci0"] is None:
        return points.sparkSession.createDataFrame([], f"`{key}` string, node_id bigint, distance_m double").select(
            F.col(key).cast(points.schema[key].dataType).alias(key), "node_id", "distance_m"
        )
    inside = {c: F.least(F.greatest(F.col(name), F.lit(ext[f"{c}0"])), F.lit(ext[f"{c}1"])) for c, name in (("lat", lat), ("lon", lon))}
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(key),
        F.col(lat).alias("p_lat"),
        F.col(lon).alias("p_lon"),
        F.abs(F.col(lat) - inside["lat"]).alias("gap_lat"),
        F.abs(F.col(lon) - inside["lon"]).alias("gap_lon"),
        F.floor(inside["lat"] / cell_deg).cast("long").alias("pci"),
        F.floor(inside["lon"] / cell_deg).cast("long").alias("pcj"),
    )
    pts = pts.withColumn(
        "r_full",
        F.greatest(
            F.abs(F.col("pci") - F.lit(ext["ci0"])),
            F.abs(F.col("pci") - F.lit(ext["ci1"])),
            F.abs(F.col("pcj") - F.lit(ext["cj0"])),
            F.abs(F.col("pcj") - F.lit(ext["cj1"])),
        ),
    )
    shrink = F.cos(F.radians("p_lat")) * math.cos(math.radians(ext["lat_abs"]))
    pts = pts.withColumn("shrink", shrink)
    remaining = pts
    found = []
    r = 1
    while True:
        near = lambda at, low, high: F.explode(F.sequence(F.greatest(F.col(at) - r, F.lit(low)), F.least(F.col(at) + r, F.lit(high))))
        block = remaining.select("*", near("pci", ext["ci0"], ext["ci1"]).alias("ci")).select("*", near("pcj", ext["cj0"], ext["cj1"]).alias("cj"))
        cand = block.join(cells, ["ci", "cj"], "inner").withColumn(
            "d", haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("n_lat"), F.col("n_lon"))
        )
        best = cand.groupBy(key, "r_full", "gap_lat", "gap_lon", "shrink").agg(F.min(F.struct("d", "node_id")).alias("b"))
        bound = _distance_lower_bound(r * cell_deg, F.col("gap_lat"), F.col("gap_lon"), F.col("shrink"))
        ok = (F.col("r_full") <= r) | (F.col("b.d") <= bound)
        accepted = best.where(ok).select(key, F.col("b.node_id").alias("node_id"), F.col("b.d").alias("distance_m"))
        accepted = write_table(accepted, new_output_dir(points.sparkSession, "nearest_nodes"))
        found.append(accepted)
        remaining = remaining.join(accepted.select(key), key, "left_anti").where(F.col("r_full") > r)
        if remaining.isEmpty():
            break
        r *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def distance_matrix(stops: DataFrame, by: Sequence[str] = (), key: str = "cluster_id") -> DataFrame:
    """All ordered pairs of stops within each group, in whole metres.

    Stop sets are small by construction (at most the top 10 per group), so
    each group's stops are gathered into one array and paired in place.
    """
    grp = list(by)
    gathered = stops.groupBy(*grp).agg(
        F.collect_list(F.struct(F.col(key).alias("k"), F.col("centroid_lat").alias("la"), F.col("centroid_lon").alias("lo"))).alias("s")
    ) if grp else stops.agg(
        F.collect_list(F.struct(F.col(key).alias("k"), F.col("centroid_lat").alias("la"), F.col("centroid_lon").alias("lo"))).alias("s")
    )
    a = gathered.select(*grp, "s", F.explode("s").alias("a"))
    ab = a.select(*grp, "a", F.explode("s").alias("b"))
    meters = haversine_m(F.col("a.la"), F.col("a.lo"), F.col("b.la"), F.col("b.lo"))
    return ab.select(
        *grp,
        F.col("a.k").alias("src_cluster"),
        F.col("b.k").alias("dst_cluster"),
        F.when(F.col("a.k") == F.col("b.k"), F.lit(0)).otherwise(F.floor(meters)).cast("long").alias("meters"),
    )
