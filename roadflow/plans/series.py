"""Monthly traffic series and source indices per counter."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import register, report, series
from roadflow.operators.execution import run_concurrently
from roadflow.operators.reshape import union_with_source_tag
from roadflow.plans.study import PointGroup, Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.tables import YEAR_PARTITION_COLUMNS, save_output


def route_monthly_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the coverage-filtered, gap-filled monthly traffic of every route counter."""
    series_df = series.build_route_series_table(
        Study(spark, data_dir, settings).route_roster.series()
    )
    return save_output(
        series_df, output_dir, "route_monthly_series", YEAR_PARTITION_COLUMNS
    )


def watchlist_monthly_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the coverage-filtered, gap-filled monthly traffic of every watchlist counter."""
    point_group = Study(spark, data_dir, settings).watchlist_roster
    series_df = series.build_watchlist_series_table(point_group.series())
    return save_output(
        series_df, output_dir, "watchlist_monthly_series", YEAR_PARTITION_COLUMNS
    )


def route_point_indices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the summer source indices and volumes of every route counter, with its ``route_id``."""
    indices_df = Study(spark, data_dir, settings).route_indices
    return save_output(
        indices_df, output_dir, "route_point_indices", YEAR_PARTITION_COLUMNS
    )


def watchlist_point_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summer source indices and volumes of every watchlist counter."""
    point_group = Study(spark, data_dir, settings).watchlist_roster
    return point_group.indices.rows.join(point_group.points, "point_id", "semi").drop(
        "index_total"
    )


def point_month_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save traffic joined with indices for both point groups, as a base table for comparisons."""
    study = Study(spark, data_dir, settings)
    point_groups = {"route": study.route_roster, "watchlist": study.watchlist_roster}
    panels = dict(
        zip(
            point_groups,
            run_concurrently(spark, PointGroup.panel, point_groups.values()),
        )
    )
    panel_df = union_with_source_tag(panels, "roster").select(
        "roster",
        "area",
        "point_id",
        "point_label",
        "year",
        "month",
        "mdt",
        "index",
        "base_volume",
        "calculation_volume",
    )
    return save_output(
        panel_df, output_dir, "point_month_panel", YEAR_PARTITION_COLUMNS
    )


def monthly_series_wide(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    position: int | None = None,
) -> DataFrame:
    """Pivot traffic to one row per route counter and year, with a column per month up to season end.

    ``position`` filters to a single route by its position in the catalog.
    """
    study = Study(spark, data_dir, settings)
    points_df = study.route_members.select("route_name", "point_id", "name", "road")
    long_df = replace(study.route_roster, points=points_df).series()
    if position is not None:
        catalog_df = register.route_catalog(study.inputs["routes"])
        long_df = report.assign_to_sections(long_df, catalog_df, position).drop(
            "position"
        )
    return series.pivot_by_month(long_df, settings.season_months[-1])
