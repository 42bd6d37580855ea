"""Views of each stage from the raw register and route network to labeled route counters."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, lit, month, year

from roadflow.analysis import network, register, report
from roadflow.functions import formats, periods, text
from roadflow.operators.dedup import first_per_key
from roadflow.operators.joins import lookup_join
from roadflow.operators.reshape import union_by_name
from roadflow.plans import catalog, preparation
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.inputs import InputReader, watchlist_from_pairs
from roadflow.sources.prepared import TABLE, Output, PreparedFolder
from roadflow.sources.text_files import export_output, read_csv

# (point_id, area) pairs for counters on well-known Norwegian holiday roads.
HOLIDAY_ROAD_POINTS = (
    ("38270V1751420", "Lillesand"),
    ("03556V2741763", "Lærdal - Valdres"),
    ("22500V805651", "Sørfjorden i Hardanger"),
    ("04474V1060615", "Lillehammer"),
    ("24362V72144", "Dovrefjell"),
    ("39676V885922", "Saltfjellet"),
    ("95423V930614", "Nordkapp"),
    ("04904V971774", "Svenskegrensa"),
)

_START = "first_data_with_quality_metrics"


def raw_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw register from Parquet, CSV or JSON using its declared schema."""
    return InputReader(spark, data_dir)["points"]


def raw_point_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw start time of each counter's data with quality metrics."""
    return InputReader(spark, data_dir)["point_spans"]


def raw_route_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the routes, with hex-encoded geometry, and their link rows."""
    inputs = InputReader(spark, data_dir)
    routes_df = inputs["routes"].withColumn("geometry", F.hex("geometry"))
    return union_by_name([routes_df, inputs["route_links"]])


def extended_watchlist(
    spark: SparkSession,
    data_dir: str,
    pairs: Iterable[tuple[str, str]] = HOLIDAY_ROAD_POINTS,
) -> DataFrame:
    """Return the stored watchlist with ``pairs`` upserted by ``point_id`` and a ``registered`` flag."""
    study = Study(spark, data_dir)
    manual_df = watchlist_from_pairs(spark, pairs)
    watchlist_df = union_by_name(
        [manual_df, study.inputs["watchlist"].join(manual_df, "point_id", "anti")]
    )
    registered_df = study.register.select("point_id", lit(True).alias("registered"))
    return watchlist_df.join(registered_df, "point_id", "left").fillna(
        False, ["registered"]
    )


def counted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw register by ``point_id``, keeping the first row in source order."""
    return first_per_key(raw_register(spark, data_dir), ["point_id"], ["source_order"])


def title_cased_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw name with its title-cased form."""
    title_col = text.title_case("name").alias("title")
    return raw_register(spark, data_dir).select("source_order", "name", title_col)


def untagged_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each counter's route and watchlist display names, with the configured tags stripped."""
    name_col = col("name")
    return Study(spark, data_dir).register.select(
        "point_id",
        name_col,
        text.strip_tags(name_col, settings.route_name_tags).alias("name_on_route"),
        text.strip_tags(name_col, settings.watchlist_name_tags).alias(
            "name_on_watchlist"
        ),
    )


def point_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw road reference with the road parsed from it."""
    road_col = text.road_of("road_reference").alias("road")
    return raw_register(spark, data_dir).select(
        "source_order", "road_reference", road_col
    )


def point_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route counter's label with its road and name components."""
    members_df = Study(spark, data_dir, settings).route_members
    return members_df.select("point_id", "road", "name", "point_label")


def point_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's coordinates, using the column names that mapping tools expect."""
    locations_df = Study(spark, data_dir).register.select(
        "point_id", "name", "county_name", "lon", "lat"
    )
    return locations_df.toDF("id", "name", "county", "longitude", "latitude")


def point_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter catalog without the road network position columns."""
    position_columns = ("road_network_position", "link_id", "road_link_position")
    return catalog.point_catalog(spark, data_dir).drop(*position_columns)


def exported_point_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the counter catalog to CSV in source order and read it back."""
    points_df = catalog.point_catalog(spark, data_dir).orderBy("source_order")
    return read_csv(
        spark, export_output(points_df, output_dir, "point_catalog"), points_df.schema
    )


def point_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of each registered counter's data with quality metrics, null if unknown."""
    return catalog.point_catalog(spark, data_dir).select("point_id", _START)


def start_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day of each counter's first data with quality metrics."""
    date_parts = year(_START), month(_START), dayofmonth(_START)
    start_dates_df = raw_point_spans(spark, data_dir).select("point_id", *date_parts)
    return start_dates_df.toDF("point_id", "year", "month", "day")


def start_date_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each counter's first data with quality metrics, in the report's date format."""
    since_col = periods.date_stamp(col(_START)).alias("since")
    return raw_point_spans(spark, data_dir).select("point_id", since_col)


def route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes without the geometry column, which is pruned from the scan."""
    return InputReader(spark, data_dir)["routes"].drop("geometry")


def route_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes, including those without counters."""
    return report.summary(route_names(spark, data_dir)).select("n_routes")


def route_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's report section number without saving the catalog."""
    return register.route_catalog(route_names(spark, data_dir))


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lengths in km from each route's link rows. One per route is expected."""
    length_km = formats.metres_to_kilometres(col("length_m")).alias("length_km")
    return (
        InputReader(spark, data_dir)["route_links"]
        .select("route_id", length_km)
        .distinct()
    )


def points_on_route_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters whose link belongs to at least one route."""
    study = Study(spark, data_dir)
    links_df = study.inputs["route_links"].select("link_id").distinct()
    return lookup_join(
        study.register.select("point_id", "link_id"), links_df, ["link_id"], "semi"
    )


def point_route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each counter to every route that uses its link, before a single route is assigned."""
    study = Study(spark, data_dir)
    return network.join_points_to_links(
        study.register, network.get_distinct_route_links(study.inputs["route_links"])
    )


def route_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct roads of each route's counters."""
    return Study(spark, data_dir).route_members.select("route_id", "road").distinct()


def points_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of counters assigned to each monitored route."""
    by_route = Study(spark, data_dir).assignments.groupBy("route_id")
    return by_route.agg(count("*").alias("n_points"))


def route_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored route's counter count, with its roads and counties in source order."""
    return register.summarize_routes(Study(spark, data_dir).route_members)


def points_with_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route counter with its route's summary columns."""
    study = Study(spark, data_dir)
    points_df = register.route_points(study.route_members, study.inputs["point_spans"])
    return points_df.select("point_id", "route_id", "n_points", "roads", "counties")


def section_points(
    spark: SparkSession, data_dir: str, position: int | None = None
) -> DataFrame:
    """Return the counters in each report section, or only in the section at ``position``."""
    members_df = Study(spark, data_dir).route_members
    section_points_df = report.assign_to_sections(
        members_df, route_numbers(spark, data_dir), position
    )
    return section_points_df.select("position", "route_name", "point_id")


def reloaded_route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared route counters and reload them with a separate reader, as the report does."""
    points_output = Output(TABLE, "route_points")
    prepared_dir = storage.create_scratch_dir(spark)
    preparation.prepare(spark, data_dir, prepared_dir, outputs=[points_output])
    return PreparedFolder.open(spark, prepared_dir).read(points_output)
