"""Road-graph jobs (scoping, degree, nearest node, network-tagged zones)
and patrol-planning jobs (city, per station, per station and day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwise.operators import driving
from curbwise.operators import routing as RT
from curbwise.operators.joins import checked_broadcast
from curbwise.operators import spatial as S
from curbwise.operators import streets
from curbwise.operators import zones as Z
from curbwise.operators.week_ahead import week_ahead_risk
from curbwise.plans.inputs import road_edges, road_nodes, scored
from curbwise.plans.zone_jobs import NETWORK_METHOD, hotspot_zones_table, write_zone_table
from curbwise.session import new_output_dir
from curbwise.sources.writers import write_document, write_table

SCOPE_K = 50


def network_scope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.network_scope(hotspot_zones_table(spark, data_dir), SCOPE_K)


def road_network_scope_job(spark: SparkSession, data_dir: str, box: dict | None = None) -> DataFrame:
    """Edges inside a box (default: the scope of the top 50 zones).

    The box is four numbers, read once and used as literals so that the node
    scan prunes row groups by position.
    """
    if box is None:
        box = S.network_scope(hotspot_zones_table(spark, data_dir), SCOPE_K).first().asDict()
    if box is None or box["lat_min"] is None:
        return S.scope_edges(road_edges(spark, data_dir), road_nodes(spark, data_dir).limit(0))
    scoped = S.nodes_in_box(road_nodes(spark, data_dir), box)
    return S.scope_edges(road_edges(spark, data_dir), scoped)


def node_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.node_degree(road_nodes(spark, data_dir), road_edges(spark, data_dir))


def zone_nearest_node_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest road node of every qualifying zone centre, with distance and degree."""
    zones = write_table(
        hotspot_zones_table(spark, data_dir).select("cluster_id", "centroid_lat", "centroid_lon"),
        new_output_dir(spark, "zone_centres"),
    )
    nodes = road_nodes(spark, data_dir)
    near = S.nearest_node(zones, nodes, "cluster_id", "centroid_lat", "centroid_lon")
    deg = S.node_degree(nodes, road_edges(spark, data_dir)).select("node_id", "degree")
    return (
        zones.select("cluster_id")
        .join(near, "cluster_id", "left")
        .join(deg, "node_id", "left")
        .select("cluster_id", "node_id", "distance_m", "degree")
    )


def tag_intersections(spark: SparkSession, zones: DataFrame, nodes: DataFrame, edges: DataFrame, k: int = SCOPE_K) -> DataFrame:
    """is_intersection from the road graph: for the ``k`` best-ranked zones, 1
    when the nearest node inside the padded box of their centres has more than
    two scoped directed edges; all other zones 0."""
    box = S.network_scope(zones, k).first()
    top = zones.where(F.col("priority_rank") <= k).select("cluster_id", "centroid_lat", "centroid_lon")
    flags = None
    if box is not None and box["lat_min"] is not None:
        scoped = S.nodes_in_box(nodes, box.asDict())
        deg = S.node_degree(scoped, S.scope_edges(edges, scoped)).select("node_id", "degree")
        near = S.nearest_node(top, scoped, "cluster_id", "centroid_lat", "centroid_lon")
        flags = near.join(deg, "node_id", "left").select(
            "cluster_id", (F.coalesce(F.col("degree"), F.lit(0)) > 2).cast("int").alias("flag")
        )
    out = zones.drop("is_intersection")
    if flags is None:
        return out.withColumn("is_intersection", F.lit(0))
    return out.join(flags, "cluster_id", "left").withColumn(
        "is_intersection", F.coalesce(F.col("flag"), F.lit(0)).cast("int")
    ).drop("flag")


def hotspot_zones_network_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hotspot zone table with chokepoints tagged from the road graph."""
    out = out_dir or new_output_dir(spark, "hotspot_zones_network")
    ranked = write_table(hotspot_zones_table(spark, data_dir), f"{out}/ranked")
    tagged = tag_intersections(spark, ranked, road_nodes(spark, data_dir), road_edges(spark, data_dir))
    return write_zone_table(spark, tagged.select(*Z.HOTSPOT_COLUMNS), NETWORK_METHOD, f"{out}/result", "hotspot_zones_network")


def street_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street segments ranked by the impact of the scored rows nearest to them."""
    out = new_output_dir(spark, "street_segments")
    segments = write_table(streets.street_segments(road_nodes(spark, data_dir), road_edges(spark, data_dir)), f"{out}/segments")
    by_cell = write_table(streets.segments_by_cell(segments), f"{out}/by_cell")
    return streets.street_impact(scored(spark, data_dir), segments, by_cell)


# Patrol planning.


def patrol_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.top_critical(hotspot_zones_table(spark, data_dir))


def distance_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distance_matrix(patrol_stops(spark, data_dir))


def street_distances_job(spark: SparkSession, data_dir: str, zones_dir: str | None = None) -> DataFrame:
    """Driving distances between all Critical zones along the streets, one-way rules included."""
    critical = hotspot_zones_table(spark, data_dir, zones_dir=zones_dir).where("priority_tier = 'Critical'")
    stops = write_table(critical.select("cluster_id", "centroid_lat", "centroid_lon"), new_output_dir(spark, "critical_zones"))
    return driving.street_distances(stops, road_nodes(spark, data_dir), road_edges(spark, data_dir))


def patrol_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.plan_routes(patrol_stops(spark, data_dir))


PLAN_COLUMNS = ("vehicle", "stop", "cluster_id", "lat", "lon", "epi", "location")


def write_patrol_plan(stops: DataFrame, out: str) -> DataFrame:
    """Plans tours over the stops; writes them under ``out`` as a table and as one
    JSON document with each tour's length and the objective."""
    plan = write_table(RT.plan_routes(stops), f"{out}/plan")
    tours = RT.route_summary(plan).agg(
        F.array_sort(F.collect_list(F.struct("vehicle", "n_stops", "tour_m"))).alias("tours"),
        (F.sum("tour_m") + F.lit(100) * F.max("tour_m")).alias("objective"),
    )
    stops = plan.agg(F.array_sort(F.collect_list(F.struct(*PLAN_COLUMNS))).alias("routes"))
    doc = stops.unionByName(tours, allowMissingColumns=True).coalesce(1).agg(
        F.first("routes", ignorenulls=True).alias("routes"),
        F.first("tours", ignorenulls=True).alias("tours"),
        F.first("objective", ignorenulls=True).alias("objective"),
    )
    write_document(doc, f"{out}/document")
    return plan.select(*PLAN_COLUMNS)


def patrol_routes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """City-wide tours over the top Critical zones."""
    return write_patrol_plan(patrol_stops(spark, data_dir), out_dir or new_output_dir(spark, "patrol_routes"))


def route_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.route_summary(patrol_plan(spark, data_dir)).select("vehicle", "n_stops", "tour_m")


def station_patrol_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tours per police station over its up to 10 best-ranked priority zones."""
    zones = write_table(hotspot_zones_table(spark, data_dir), new_output_dir(spark, "station_zones"))
    tops = Z.station_top_critical(zones).join(
        zones.select("cluster_id", "sample_location"), "cluster_id", "inner"
    ).withColumnRenamed("dominant_police_station", "police_station")
    plan = RT.plan_routes(tops, ["police_station"], order="station_rank")
    return plan.select("police_station", *PLAN_COLUMNS)


def station_day_patrol_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tours per station over its priority zones active that day.

    The station's stop list is small (at most 10 zones per station), so it
    is broadcast against the distinct (cell, date) pairs of scored rows.
    """
    rows = write_table(scored(spark, data_dir), new_output_dir(spark, "station_day_scored"))
    zones = write_table(Z.hotspot_zones(rows), new_output_dir(spark, "station_day_zones"))
    tops = Z.station_top_critical(zones).join(zones.select("cluster_id", "sample_location"), "cluster_id", "inner")
    tops = tops.withColumnRenamed("dominant_police_station", "police_station")
    active = rows.select("cluster_id", "date").distinct().join(checked_broadcast(tops.select("cluster_id", "police_station")), "cluster_id")
    plan = RT.plan_days(write_table(active, new_output_dir(spark, "station_day_stops")), tops)
    return plan.select("police_station", "date", *PLAN_COLUMNS)


def week_patrol_plan_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, stops_per_day: int = 10) -> DataFrame:
    """Patrol tours along the streets for each day of the coming week, through the zones with the highest forecast.

    Also writes, under ``out_dir``, the hourly forecast and one JSON document
    with each date's stops, tour lengths and objective.
    """
    out = out_dir or new_output_dir(spark, "week_patrol_plan")
    rows = write_table(scored(spark, data_dir), f"{out}/scored_rows")
    zones = write_table(Z.hotspot_zones(rows), f"{out}/zones")
    forecast = write_table(week_ahead_risk(rows, zones), f"{out}/forecast")
    daily = forecast.groupBy("date", "cluster_id").agg(F.sum("predicted_cis").alias("expected_cis"))
    best = Window.partitionBy("date").orderBy(F.desc("expected_cis"), "cluster_id")
    stops = daily.withColumn("stop_rank", F.row_number().over(best)).where(F.col("stop_rank") <= stops_per_day)
    places = zones.select("cluster_id", "centroid_lat", "centroid_lon", "sample_location")
    stops = write_table(stops.join(places, "cluster_id").withColumnRenamed("expected_cis", "EPI"), f"{out}/stops")
    ways = driving.street_distances(stops.select("cluster_id", "centroid_lat", "centroid_lon").distinct(), road_nodes(spark, data_dir), road_edges(spark, data_dir))
    plan = write_table(RT.plan_routes(stops, ["date"], distances=ways), f"{out}/plan").withColumnRenamed("epi", "expected_cis")
    tours = RT.route_summary(plan, ["date"]).groupBy("date").agg(F.array_sort(F.collect_list(F.struct("vehicle", "n_stops", "tour_m"))).alias("tours"))
    columns = ["vehicle", "stop", "cluster_id", "lat", "lon", "expected_cis"]
    days = plan.groupBy("date").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("routes")).join(tours, "date").join(RT.route_objective(plan, ["date"]), "date")
    write_document(days.agg(F.array_sort(F.collect_list(F.struct("date", "total_m", "longest_m", "objective", "tours", "routes"))).alias("days")), f"{out}/document")
    return plan.select("date", *columns)
