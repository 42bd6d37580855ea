"""Road network topology: how routes, links and counters relate to each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    forall,
    lit,
    octet_length,
    sha2,
    when,
)

from roadflow.functions.geometry import is_valid_coordinate, line_vertices
from roadflow.functions.text import parse_road_position
from roadflow.operators.execution import (
    materialize,
    run_concurrently,
    with_pushdown_barrier,
)
from roadflow.operators.graph import connected_groups, neighbour_counts
from roadflow.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from roadflow.operators.nearest import nearest_lines
from roadflow.operators.ordering import with_position_in_group


def get_distinct_route_links(route_links: DataFrame) -> DataFrame:
    """Return one row per link and route, with its segment count and first link order."""
    return route_links.groupBy("link_id", "route_id").agg(
        F.count("*").alias("n_segments"), F.min("link_order").alias("first_link_order")
    )


def get_link_assignments(route_links: DataFrame) -> DataFrame:
    """Return :func:`get_distinct_route_links` with ``n_routes`` per link and an ``assigned`` flag."""
    link_aggs = F.count("*").alias("n_routes"), F.min("first_link_order").alias(
        "winning_order"
    )
    return (
        with_group_totals(
            materialize(get_distinct_route_links(route_links)), ["link_id"], *link_aggs
        )
        .withColumn("assigned", col("first_link_order") == col("winning_order"))
        .drop("winning_order")
    )


def join_points_to_links(register: DataFrame, links: DataFrame) -> DataFrame:
    """Join each counter to all ``links`` rows for its link, salting the key to handle skew."""
    linked_points = register.select("point_id", "link_id").where("link_id IS NOT NULL")
    return salted_lookup_join(linked_points, links, ["link_id"], "point_id")


def find_points_on_shared_links(
    register: DataFrame, route_links: DataFrame
) -> DataFrame:
    """Find counters on shared links, returning one row per counter and candidate route."""
    shared_links = get_link_assignments(route_links).where("n_routes > 1")
    return join_points_to_links(register, shared_links).select(
        "point_id", "route_id", "link_id", "n_segments", "first_link_order", "assigned"
    )


def compute_monitoring_coverage(
    register: DataFrame, routes: DataFrame, route_links: DataFrame
) -> DataFrame:
    """Count each route's links and their counters, split by assignment to this or another route."""
    points_per_link = register.groupBy("link_id").agg(F.count("*").alias("n"))
    n_points = col("n")
    is_assigned = col("assigned")
    counts = {
        "n_links": F.count("*"),
        "n_links_with_point": F.count(n_points),
        "n_points": F.sum(when(is_assigned, n_points)),
        "n_points_elsewhere": F.sum(when(~is_assigned, n_points)),
    }
    route_counts = (
        lookup_join(get_link_assignments(route_links), points_per_link, ["link_id"])
        .groupBy("route_id")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    names = routes.select("route_id", "route_name")
    return names.join(route_counts, "route_id", "left").fillna(0, list(counts))


def rank_points_along_road(members: DataFrame) -> DataFrame:
    """Rank each route's counters by road and position along the road."""
    position_columns = parse_road_position("road_reference")
    positions = members.withColumns(position_columns).select(
        "point_id", "route_id", "road", *position_columns
    )
    return with_position_in_group(
        positions, ["route_id"], ["road", *position_columns, "point_id"]
    )


def find_nearest_routes(
    register: DataFrame, routes: DataFrame, tie_metres: float = 0.001
) -> DataFrame:
    """Find each counter's ``nearest_route_id`` and its ``distance_m`` to that route's line.

    Both are null for counters with invalid coordinates. Only lines with valid coordinates are
    considered. Lines within ``tie_metres`` of the nearest are tied, and the lowest id is chosen.
    """
    parsed_routes = with_pushdown_barrier(
        routes, "vertices", line_vertices(col("geometry"))
    )
    lines = parsed_routes.where(
        forall("vertices", lambda vertex: is_valid_coordinate(vertex["x"], vertex["y"]))
    )
    nearest = nearest_lines(
        register.where(is_valid_coordinate(col("lon"), col("lat"))),
        lines.select(col("route_id").alias("line"), "vertices"),
        tie_metres,
    )
    return lookup_join(register, nearest, ["lon", "lat"]).select(
        "point_id",
        col("line").alias("nearest_route_id"),
        col("distance").alias("distance_m"),
    )


def find_corridors(route_links: DataFrame) -> DataFrame:
    """Find each route's connected component, where routes are connected by shared links."""
    memberships = (
        route_links.select("route_id", "link_id").distinct().toDF("node", "hub")
    )
    memberships = materialize(memberships)
    components, neighbours = run_concurrently(
        route_links.sparkSession,
        lambda fn: fn(memberships),
        [connected_groups, neighbour_counts],
    )
    routes = (
        memberships.select("node")
        .distinct()
        .join(components, "node", "left")
        .join(neighbours, "node", "left")
        .withColumn("group", coalesce("group", "node"))
    )
    component_sizes = components.groupBy("group").agg(
        (F.count("*") + 1).alias("n_routes")
    )
    return (
        lookup_join(routes, component_sizes, ["group"])
        .fillna({"n_routes": 1, "n_neighbours": 0})
        .select(
            col("node").alias("route_id"),
            col("group").alias("group_id"),
            "n_routes",
            "n_neighbours",
        )
    )


def build_route_inventory(
    geometry: DataFrame, names: DataFrame, route_links: DataFrame
) -> DataFrame:
    """List each route's name, geometry size and hash, and link counts."""
    geometry_stats = geometry.select(
        "route_id",
        octet_length("geometry").cast("bigint").alias("geometry_bytes"),
        sha2("geometry", 256).alias("geometry_sha256"),
    )
    link_counts = route_links.groupBy("route_id").agg(
        F.count("*").alias("n_link_rows"), count_distinct("link_id").alias("n_links")
    )
    return (
        names.select("route_id", lit(True).alias("in_routes"), "route_name")
        .join(geometry_stats, "route_id", "left")
        .join(link_counts, "route_id", "full")
        .fillna({"in_routes": False, "n_link_rows": 0, "n_links": 0})
    )
