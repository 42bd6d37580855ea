"""Comparisons for the busiest and watchlist counters in the focus month (July by default)."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import comparisons
from roadflow.functions.periods import Calendar
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.tables import save_output

# Maps panel columns back to their names in the source route tables.
_ROUTE_NAMES = {"area": "route_name", "index": "index_total_p"}


def busiest_point_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's busiest counter with a non-null index in the focus month, keeping ties."""
    panel_df = Study(spark, data_dir, settings).route_roster.panel(
        settings.report_month
    )
    return (
        comparisons.busiest(panel_df)
        .withColumnsRenamed(_ROUTE_NAMES)
        .select(
            "route_name",
            "route_id",
            "point_id",
            "point_label",
            "mdt",
            "index_total",
            "index_total_p",
            "base_volume",
            "calculation_volume",
        )
    )


def busiest_point_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a year-over-year comparison of the focus month for each route's busiest counter."""
    panel_df = Study(spark, data_dir, settings).route_roster.panel(
        settings.compared_months
    )
    comparison_df = comparisons.compare_busiest_points(
        panel_df, settings.compared_years
    )
    return save_output(comparison_df, output_dir, "busiest_point_comparison")


def watchlist_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a year-over-year comparison of the focus month for every watchlist counter."""
    panel_df = Study(spark, data_dir, settings).watchlist_roster.panel(
        settings.compared_months
    )
    comparison_df = comparisons.compare_years(panel_df, settings.compared_years)
    return save_output(comparison_df, output_dir, "watchlist_comparison")


def busiest_point_by_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the busiest counters for every edition year, each with its previous-year values."""
    focus_months = Calendar(settings.traffic_years, (settings.focus_month,))
    panel_df = Study(spark, data_dir, settings).route_roster.panel(focus_months)
    return comparisons.get_busiest_by_year(panel_df).withColumnRenamed(
        "area", "route_name"
    )


def pinned_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's busiest counter in the focus month, plus counters pinned by editors."""
    study = Study(spark, data_dir, settings)
    panel_df = study.route_roster.panel(settings.report_month)
    selected_df = comparisons.get_busiest_and_pinned(
        panel_df, study.inputs["point_pins"]
    )
    return selected_df.withColumnsRenamed(_ROUTE_NAMES).select(
        "route_name",
        "point_id",
        "point_label",
        "mdt",
        "index_total_p",
        "base_volume",
        "calculation_volume",
        "pinned",
    )
