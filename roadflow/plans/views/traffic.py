"""Traffic views, from raw fetches to gap-filled series, comparisons and report sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from roadflow.analysis import comparisons, report, seasons, series
from roadflow.functions import formats, periods
from roadflow.operators.execution import materialize
from roadflow.operators.ranking import top_per_group
from roadflow.operators.reshape import move_column_before, union_by_name
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import extracts
from roadflow.sources.inputs import InputReader
from roadflow.sources.schemas import TRAFFIC_KEY


def all_fetched_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored traffic with the valid lines of the yearly extracts, keeping duplicates."""
    inputs = InputReader(spark, data_dir)
    parsed_df = extracts.parse_extracts(inputs["traffic_extracts"])
    return union_by_name(
        [inputs["monthly_traffic"], extracts.get_valid_lines(parsed_df)]
    )


def route_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest record per route counter and month, before the coverage filter."""
    study = Study(spark, data_dir, settings)
    history_df = study.traffic.where(settings.traffic_history.contains())
    return history_df.join(study.assignments, "point_id", "semi")


def covered_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest traffic records that pass the coverage filter."""
    return Study(spark, data_dir, settings).covered_traffic


def recent_summer_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest traffic records for the two compared summers."""
    return Study(spark, data_dir).traffic.where(settings.compared_seasons.contains())


def labelled_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route counter's label and coverage-filtered traffic, before gap filling.

    A counter without traffic records gets one row with null traffic columns.
    """
    roster = Study(spark, data_dir, settings).route_roster
    monthly_df = roster.points.join(roster.traffic.rows, "point_id", "left")
    return monthly_df.select("point_label", *TRAFFIC_KEY, "mdt")


def traffic_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the gap-filled monthly series for each route counter."""
    return (
        Study(spark, data_dir, settings)
        .route_roster.series()
        .select(*TRAFFIC_KEY, "mdt")
    )


def route_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the route counters' gap-filled traffic joined with each month's supplied index."""
    panel_df = Study(spark, data_dir, settings).route_roster.panel()
    return panel_df.select(*TRAFFIC_KEY, "mdt", "index")


def month_axis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first and last month of the axis shared by all route charts."""
    roster = Study(spark, data_dir, settings).route_roster
    return report.get_month_axis_limits(
        series.build_route_series_table(roster.series())
    )


def monthly_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest traffic records with each month's day count and total vehicle count."""
    n_days = periods.days_in_month("year", "month")
    traffic_df = Study(spark, data_dir).traffic.select(*TRAFFIC_KEY, "mdt")
    return traffic_df.withColumns({"n_days": n_days, "n_vehicles": n_days * col("mdt")})


def traffic_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month start date and overlay chart date of the latest traffic records."""
    return Study(spark, data_dir).traffic.select(
        "point_id",
        periods.month_start("year", "month").alias("month_start"),
        periods.overlay_date("month").alias("month_date"),
    )


def traffic_month_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full and abbreviated month labels of the latest traffic records."""
    return Study(spark, data_dir).traffic.select(
        *TRAFFIC_KEY,
        periods.month_label(col("month")).alias("month_name"),
        periods.month_label(col("month"), short=True).alias("short_name"),
    )


def chart_legend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the bars per year in the route charts, with the year as a string category."""
    roster = Study(spark, data_dir, settings).route_roster
    bars_df = report.build_bar_chart(series.build_route_series_table(roster.series()))
    return bars_df.groupBy("year").agg(count("mdt").alias("n_bars"))


def record_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the counter and month with the highest MDT per route name, keeping ties."""
    roster = Study(spark, data_dir, settings).route_roster
    monthly_df = roster.points.join(roster.traffic.rows, "point_id")
    return top_per_group(
        materialize(monthly_df.select("area", *TRAFFIC_KEY, "mdt")), ["area"], "mdt"
    )


def route_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the focus month year over year for every route counter, regardless of rank."""
    panel_df = Study(spark, data_dir, settings).route_roster.panel(
        settings.compared_months
    )
    return comparisons.compare_years(panel_df, settings.compared_years)


def route_comparison_by_measure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return :func:`route_comparison` with both traffic columns before both index columns."""
    previous_year, report_year = settings.compared_years
    comparison_df = route_comparison(spark, data_dir, settings)
    return move_column_before(
        comparison_df, f"mdt_{report_year}", f"index_{previous_year}"
    )


def printed_figures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return :func:`route_panel` with traffic and index formatted for the report."""
    formatted_columns = {
        "mdt": formats.format_mdt("mdt"),
        "index": formats.format_index("index"),
    }
    return route_panel(spark, data_dir, settings).withColumns(formatted_columns)


def route_summers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route counter's mean summer traffic and number of months with an index.

    The mean is null if any month's traffic is null.
    """
    panel_df = Study(spark, data_dir, settings).route_roster.panel(
        settings.report_season
    )
    return seasons.summarize(panel_df).select(
        "area", "point_id", "mean_mdt", "n_months"
    )


def complete_summers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter :func:`route_summers` to complete seasons, eligible for the busiest-counter ranking."""
    return seasons.complete(
        route_summers(spark, data_dir, settings), settings.season_months
    )


def watchlist_sheet_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the watchlist's monthly rows and total rows for the season sheet."""
    panel_df = Study(spark, data_dir, settings).watchlist_roster.panel(
        settings.report_season
    )
    return seasons.build_month_and_total_rows(
        seasons.summarize(panel_df), settings.season_months
    ).drop("month")
