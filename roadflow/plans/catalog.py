"""Catalog queries for traffic counters, routes and counter-to-route assignments."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import network, register
from roadflow.functions.text import norwegian_sort_key
from roadflow.operators.ordering import with_position
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.inputs import InputReader
from roadflow.sources.tables import save_output


def point_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per counter, with its road and the start of its quality-rated data."""
    study = Study(spark, data_dir)
    return register.point_catalog(study.register, study.inputs["point_spans"])


def route_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all routes, numbered in name order to match the report sections."""
    catalog_df = register.route_catalog(InputReader(spark, data_dir)["routes"])
    return save_output(catalog_df, output_dir, "route_catalog")


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the routes by name using Norwegian collation, the order local readers expect."""
    names_df = InputReader(spark, data_dir)["routes"].select("route_id", "route_name")
    return with_position(names_df, [norwegian_sort_key("route_name"), "route_id"])


def route_points(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save each route counter with its single assigned route, its label and a route summary."""
    study = Study(spark, data_dir, settings)
    points_df = register.route_points(study.route_members, study.inputs["point_spans"])
    return save_output(points_df, output_dir, "route_points")


def watchlist_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the labelled watchlist counters on other holiday roads, dropping unknown IDs."""
    return Study(spark, data_dir, settings).watchlist_members


def points_along_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's counters by their position along its roads."""
    return network.rank_points_along_road(Study(spark, data_dir).route_members)


def shared_link_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters that match multiple routes, flagging the route assigned to each."""
    study = Study(spark, data_dir)
    return network.find_points_on_shared_links(
        study.register, study.inputs["route_links"]
    )


def route_monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counter coverage per route, including routes with no counters."""
    study = Study(spark, data_dir)
    inputs = study.inputs
    return network.compute_monitoring_coverage(
        study.register, inputs["routes"], inputs["route_links"]
    )


def connected_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors: connected components of routes that share links, and so may share counters."""
    return network.find_corridors(InputReader(spark, data_dir)["route_links"])


def point_nearest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's nearest route by geometry alongside the route assigned by its link."""
    study = Study(spark, data_dir)
    assigned_df = study.assignments.withColumnRenamed("route_id", "assigned_route_id")
    nearest_df = network.find_nearest_routes(study.register, study.inputs["routes"])
    return nearest_df.join(assigned_df, "point_id", "left").select(
        "point_id", "assigned_route_id", "nearest_route_id", "distance_m"
    )
