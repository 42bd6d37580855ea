"""Counter and route catalogues, labels, and counter-to-route assignments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, min_by

from roadflow.functions.text import point_label, road_of, strip_tags, title_case
from roadflow.operators.dedup import first_per_key
from roadflow.operators.execution import materialize, materialize_with_sum
from roadflow.operators.joins import (
    MAX_BROADCAST_BYTES,
    estimate_broadcast_bytes,
    lookup_join,
    salted_lookup_join,
    with_group_totals,
)
from roadflow.operators.ordering import with_position
from roadflow.operators.reshape import collect_distinct_in_order

CATALOG_COLUMNS = (
    "point_id",
    "name",
    "road",
    "county_geono",
    "county_name",
    "municipality_name",
    "lat",
    "lon",
    "road_network_position",
    "link_id",
    "road_link_position",
    "first_data_with_quality_metrics",
    "source_order",
)
ROUTE_COLUMNS = (
    "route_id",
    "route_name",
    "length_m",
    "point_label",
    "n_points",
    "roads",
    "counties",
)


def clean_register(points: DataFrame) -> DataFrame:
    """Deduplicate to each counter's first row, title-case ``name`` and add ``road``."""
    return first_per_key(points, ["point_id"], ["source_order"]).withColumns(
        {"name": title_case("name"), "road": road_of("road_reference")}
    )


def point_catalog(register: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the start time of each counter's quality-rated data to the cleaned register."""
    return register.join(spans, "point_id", "left").select(*CATALOG_COLUMNS)


def route_catalog(routes: DataFrame) -> DataFrame:
    """Return routes without geometry, numbered in name order to match the report sections."""
    return with_position(
        routes.select("route_id", "route_name"), ["route_name", "route_id"]
    )


def assign_links_to_routes(route_links: DataFrame) -> DataFrame:
    """Assign each link to one route, resolving shared links by the lowest ``link_order``."""
    return first_per_key(route_links, ["link_id"], ["link_order"]).drop("link_order")


def route_members(
    register: DataFrame, route_links: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Return counters on a route, with ``route_id``, ``route_name``, ``length_m`` and a label.

    Links are deduplicated to one route each before the join, so the join cannot fan out.
    """
    linked_points = register.where("link_id IS NOT NULL")
    return _with_point_label(
        lookup_join(
            linked_points, assign_links_to_routes(route_links), ["link_id"], "inner"
        ),
        tags,
    )


def with_on_route(register: DataFrame, route_links: DataFrame) -> DataFrame:
    """Add an ``on_route`` flag indicating whether any route uses the counter's link."""
    links = route_links.select("link_id").distinct().withColumn("on_route", lit(True))
    return lookup_join(register, links, ["link_id"]).fillna(False, ["on_route"])


def watchlist_members(
    register: DataFrame, watchlist: DataFrame, tags: Sequence[str]
) -> DataFrame:
    """Return ``point_id``, ``point_label`` and ``area`` for registered watchlist counters."""
    members = _with_point_label(register.join(watchlist, "point_id"), tags)
    return members.select("point_id", "point_label", "area")


def summarize_routes(members: DataFrame) -> DataFrame:
    """Aggregate each route's counters into ``n_points`` and distinct ``roads`` and ``counties``."""
    list_columns = {"roads": "road", "counties": "county_name"}
    summaries = collect_distinct_in_order(
        members, ["route_id"], "source_order", list_columns
    )
    return summaries.withColumnRenamed("n_rows", "n_points")


def route_points(
    members: DataFrame, spans: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Join each route counter's catalogue row to its route summary.

    The total size of all counters' road and county values is an upper bound for the summaries. They
    are broadcast if that bound fits; otherwise a salted join handles skew from large routes.
    """
    members, estimated_bytes = materialize_with_sum(
        members.join(spans, "point_id", "left"),
        estimate_broadcast_bytes(["road", "county_name"]),
    )
    summaries = summarize_routes(members)
    if estimated_bytes <= max_broadcast_bytes:
        enriched = lookup_join(members, broadcast(summaries), ["route_id"], "inner")
    else:
        enriched = salted_lookup_join(members, summaries, ["route_id"], "point_id")
    return enriched.select(*CATALOG_COLUMNS, *ROUTE_COLUMNS)


def find_conflicting_listings(points: DataFrame, route_links: DataFrame) -> DataFrame:
    """Find listings whose name or route differs from the counter's first, returning both values."""
    listings = materialize(
        lookup_join(points, assign_links_to_routes(route_links), ["link_id"]).select(
            "point_id", "source_order", title_case("name").alias("name"), "route_id"
        )
    )
    return with_group_totals(
        listings,
        ["point_id"],
        min_by("name", "source_order").alias("counted_name"),
        min_by("route_id", "source_order").alias("counted_route_id"),
    ).where("NOT (name <=> counted_name AND route_id <=> counted_route_id)")


def _with_point_label(points: DataFrame, tags: Sequence[str]) -> DataFrame:
    cleaned = points.withColumn("name", strip_tags(col("name"), tags))
    return cleaned.withColumn("point_label", point_label("road", "name"))
