"""Indices of year-over-year change in summer traffic."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import figures, indices
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.tables import save_output
from roadflow.sources.text_files import export_output


def route_index_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save and export each route's year-over-year change, by month and for the summer."""
    study = Study(spark, data_dir, settings)
    output_dir = storage.resolve_output_dir(spark, output_dir)
    routes_df = study.inputs["routes"]
    index_df = indices.route_index_table(
        study.route_indices, routes_df, settings.season_months
    )
    saved_df = save_output(index_df, output_dir, "route_index_table")
    export_output(indices.route_index_export(saved_df), output_dir, "route_index_table")
    return saved_df


def network_index_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the year-over-year change across all routes, by month and for the summer."""
    study = Study(spark, data_dir, settings)
    index_df = indices.network_index_table(study.route_indices, settings.season_months)
    return save_output(index_df, output_dir, "network_index_table")


def route_month_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's year-over-year change, with one column per summer month."""
    return _index_table(Study(spark, data_dir, settings), ["route_id"]).drop("summer")


def route_season_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's year-over-year change for the whole summer."""
    index_df = _index_table(Study(spark, data_dir, settings), ["route_id"])
    return index_df.select("route_id", "index_period", "summer")


def network_month_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the year-over-year change across all routes, with one column per summer month."""
    return _index_table(Study(spark, data_dir, settings), []).drop("summer")


def network_season_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the year-over-year change across all routes for the whole summer."""
    return _index_table(Study(spark, data_dir, settings), []).select(
        "index_period", "summer"
    )


def _index_table(study: Study, keys: list[str]) -> DataFrame:
    return indices.build_index_table(
        study.route_indices, keys, study.settings.season_months
    )


def index_all_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return route and network volumes and indices, by month and by summer, in long format."""
    return indices.aggregate_all_levels(Study(spark, data_dir, settings).route_indices)


def chained_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each route counter's summer change over the full history, compounded annually."""
    study = Study(spark, data_dir, settings)
    return indices.compute_chained_point_index(
        study.route_indices, settings.index_years
    )


def route_chained_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each route's summer change between every pair of years, compounded annually."""
    study = Study(spark, data_dir, settings)
    return indices.compute_chained_route_index(
        study.route_indices, settings.index_years
    )


def point_index_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each counter's contribution to its route's summer index and the leave-one-out index."""
    return indices.compute_point_contributions(
        Study(spark, data_dir, settings).route_indices
    )


def matched_panel_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each route's summer index with a like-for-like one from counters with no data gaps."""
    n_months = len(settings.index_history.month_numbers())
    return indices.compute_matched_panel_index(
        Study(spark, data_dir, settings).route_indices, n_months
    )


def county_index_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the summer change per county, separately for the routes and all other roads."""
    study = Study(spark, data_dir, settings)
    return indices.compute_index_by_county(study.season_indices, study.all_points)


def day_type_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each route's weekday and weekend summer change, and its weekend share of traffic."""
    study = Study(spark, data_dir, settings)
    day_type_filter = figures.is_monthly(figures.WEEKDAYS, figures.WEEKENDS)
    fetches_df = study.inputs["point_indices"].where(
        settings.index_history.contains() & day_type_filter
    )
    return indices.compute_index_by_day_type(
        figures.get_latest_indices(fetches_df).join(study.assignments, "point_id")
    )
