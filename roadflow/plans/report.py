"""Jobs that build the full report from prepared tables, or individual parts from the raw inputs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import comparisons, indices, maps, register, report, series
from roadflow.operators.execution import materialize, run_concurrently
from roadflow.operators.joins import lookup_join
from roadflow.operators.reshape import union_with_source_tag
from roadflow.plans import preparation
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.inputs import InputReader
from roadflow.sources.prepared import TABLE, Output, PreparedFolder
from roadflow.sources.tables import save_output
from roadflow.sources.text_files import export_features, export_output

NEEDED_TABLES = (
    "route_catalog",
    "route_points",
    "route_monthly_series",
    "route_index_table",
    "network_index_table",
    "busiest_point_comparison",
    "watchlist_monthly_series",
    "watchlist_comparison",
)


def build_report(
    spark: SparkSession,
    prepared_dir: str,
    output_dir: str,
    report_date: date | None = None,
) -> DataFrame:
    """Run :func:`write_report` and return an outline of the report's sections."""
    tables = write_report(spark, prepared_dir, output_dir, report_date)
    catalog = PreparedFolder.open(spark, prepared_dir).table("route_catalog")
    return report.build_outline(
        catalog, tables["route_seasonal_profile"], tables["route_index_slice"]
    )


def write_report(
    spark: SparkSession,
    prepared_dir: str,
    output_dir: str,
    report_date: date | None = None,
) -> dict[str, DataFrame]:
    """Write the seven report tables using only prepared tables, then read them back and return them.

    Display tables are also exported as CSV with their display headers. Uses the preparation run's
    settings, and ``report_date`` defaults to today. Fails fast if a required table is missing.
    """
    folder = PreparedFolder.open(spark, prepared_dir)
    folder.require(Output(TABLE, name) for name in NEEDED_TABLES)
    read_table = folder.table
    settings = folder.settings
    catalog = read_table("route_catalog")

    def export_overview() -> DataFrame:
        table = report.build_overview_table(read_table("route_points"))
        export_output(table.as_printed(), output_dir, "route_overview")
        return table.rows

    builders = {
        "report_summary": lambda: report.summary(catalog, report_date),
        "route_overview": export_overview,
        "route_seasonal_profile": lambda: report.build_route_bar_charts(
            read_table("route_monthly_series"), catalog
        ),
        "route_index_slice": lambda: report.build_section_index_tables(
            read_table("route_index_table"), catalog, settings.season_months
        ),
        "publication_index_tables": lambda: _publish_indices(
            read_table("route_index_table"),
            read_table("network_index_table"),
            settings,
            output_dir,
        ),
        "publication_point_tables": lambda: _publish_comparisons(
            read_table("busiest_point_comparison"),
            read_table("watchlist_comparison"),
            settings,
            output_dir,
        ),
        "watchlist_seasonal_profile": lambda: report.build_bar_chart(
            read_table("watchlist_monthly_series")
        ),
    }
    tables = run_concurrently(
        spark, lambda name: save_output(builders[name](), output_dir, name), builders
    )
    return dict(zip(builders, tables))


def build_report_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Rebuild a full edition: write the ``prepared`` tables, then build ``report`` from them.

    ``report_date`` defaults to the edition date.
    """
    report_date = report_date or settings.edition_date
    output_dir = storage.resolve_output_dir(spark, output_dir)
    prepared_dir = storage.join(output_dir, "prepared")
    tables = [output for output in preparation.OUTPUTS if output.kind == TABLE]
    preparation.prepare(spark, data_dir, prepared_dir, settings, tables)
    return build_report(
        spark, prepared_dir, storage.join(output_dir, "report"), report_date
    )


def report_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    report_date: date | None = None,
) -> DataFrame:
    """Return the introduction's route count and report date, which defaults to the edition date."""
    return report.summary(
        InputReader(spark, data_dir)["routes"], report_date or settings.edition_date
    )


def publish_route_map(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    tolerance_m: float = 500,
) -> DataFrame:
    """Export map layers for the counters and the simplified route lines with their traffic change.

    Each layer is a directory of newline-delimited GeoJSON. Returns the saved features of both.
    """
    study = Study(spark, data_dir, settings)
    map_dir = storage.resolve_output_dir(spark, output_dir)
    study.inputs.check(["points", "routes", "route_links", "point_indices"])
    routes = study.inputs["routes"]
    year = settings.report_year
    layers = {
        "point": maps.build_point_layer(study.route_members),
        "route": maps.build_route_layer(routes, study.route_indices, year, tolerance_m),
    }
    features = run_concurrently(
        spark, lambda name: export_features(layers[name], map_dir, name), layers
    )
    return union_with_source_tag(dict(zip(layers, features)), "layer").select(
        "layer", "route_id", "point_id", "label", "summer", "geometry"
    )


def route_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview table of each monitored route's counties, roads, length and counters."""
    members = Study(spark, data_dir).route_members
    route_columns = ["route_id", "route_name", "length_m"]
    members = materialize(
        members.select(*route_columns, "source_order", "road", "county_name")
    )
    # Join the aggregated lists once per route, rather than once per counter as in the saved table.
    routes = members.select(*route_columns).distinct()
    return report.build_overview_table(
        lookup_join(routes, register.summarize_routes(members), ["route_id"])
    ).rows


def route_seasonal_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    position: int | None = None,
) -> DataFrame:
    """Return bar chart data, including gaps, for all route sections or the one at ``position``."""
    traffic, catalog = _build_series_and_catalog(Study(spark, data_dir, settings))
    return report.build_route_bar_charts(traffic, catalog, position)


def observed_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    position: int | None = None,
) -> DataFrame:
    """Return line chart data, excluding gaps, for all route sections or the one at ``position``."""
    traffic, catalog = _build_series_and_catalog(Study(spark, data_dir, settings))
    return report.build_route_line_charts(traffic, catalog, position)


def watchlist_seasonal_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return bar chart data for the watchlist, including gaps."""
    roster = Study(spark, data_dir, settings).watchlist_roster
    return report.build_bar_chart(series.build_watchlist_series_table(roster.series()))


def route_index_slice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    position: int | None = None,
) -> DataFrame:
    """Return the captioned index table for all route sections or the one at ``position``."""
    study = Study(spark, data_dir, settings)
    routes = study.inputs["routes"]
    months = settings.season_months
    table = indices.route_index_table(study.route_indices, routes, months)
    return report.build_section_index_tables(
        table, register.route_catalog(routes), months, position
    )


def publication_index_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the per-route and network-wide index summary tables."""
    study = Study(spark, data_dir, settings)
    volumes = materialize(indices.sum_volumes_by_route_month(study.route_indices))
    by_route = indices.route_index_table(
        volumes, study.inputs["routes"], settings.season_months
    )
    network = indices.network_index_table(volumes, settings.season_months)
    return _publish_indices(by_route, network, settings, output_dir)


def publication_point_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the comparison tables for the routes' busiest counters and for the watchlist."""
    study = Study(spark, data_dir, settings)
    route_panel, watchlist_panel = run_concurrently(
        spark,
        lambda roster: roster.panel(settings.compared_months),
        [study.route_roster, study.watchlist_roster],
    )
    busiest = comparisons.compare_busiest_points(route_panel, settings.compared_years)
    watchlist = comparisons.compare_years(watchlist_panel, settings.compared_years)
    return _publish_comparisons(busiest, watchlist, settings, output_dir)


def publication_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all four summary tables and return their rows tagged by ``topic`` (indices or points)."""
    output_dir = storage.resolve_output_dir(spark, output_dir)
    jobs = {"indices": publication_index_tables, "points": publication_point_tables}
    tables = run_concurrently(
        spark, lambda job: job(spark, data_dir, settings, output_dir), jobs.values()
    )
    return union_with_source_tag(dict(zip(jobs, tables)), "topic")


def _build_series_and_catalog(study: Study) -> list[DataFrame]:
    return run_concurrently(
        study.inputs.spark,
        lambda build: build(),
        [
            lambda: series.build_route_series_table(study.route_roster.series()),
            lambda: register.route_catalog(study.inputs["routes"]),
        ],
    )


def _publish_indices(
    by_route: DataFrame, network: DataFrame, settings: Settings, output_dir: str | None
) -> DataFrame:
    months = settings.season_months
    return _publish(
        by_route.sparkSession,
        output_dir,
        "indices",
        {
            "routes": lambda: report.format_route_indices(by_route, months),
            "network": lambda: report.format_network_indices(network, months),
        },
    )


def _publish_comparisons(
    busiest: DataFrame, watchlist: DataFrame, settings: Settings, output_dir: str | None
) -> DataFrame:
    compared_months = settings.compared_months
    return _publish(
        busiest.sparkSession,
        output_dir,
        "comparison",
        {
            "routes": lambda: report.format_comparison(
                busiest, report.ROUTE_HEADER, compared_months
            ),
            "watchlist": lambda: report.format_comparison(
                watchlist, report.AREA_HEADER, compared_months
            ),
        },
    )


def _publish(
    spark: SparkSession,
    output_dir: str | None,
    topic: str,
    tables: dict[str, Callable[[], report.ReportTable]],
) -> DataFrame:
    """Export each table as ``<topic>_<table_name>.csv`` and return the union of their rows."""
    output_dir = storage.resolve_output_dir(spark, output_dir)

    def export_table(name: str) -> DataFrame:
        table = tables[name]()
        export_output(table.as_printed(), output_dir, f"{topic}_{name}")
        return table.rows

    return union_with_source_tag(
        dict(zip(tables, run_concurrently(spark, export_table, tables))), "table_name"
    )
