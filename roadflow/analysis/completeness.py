"""Completeness checks for missing monthly data and outstanding fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    month,
    size,
    when,
    year,
)

from roadflow.analysis.figures import is_usable
from roadflow.functions.periods import month_of, month_start, year_of
from roadflow.operators.grid import Monthly
from roadflow.operators.reshape import union_by_name, union_with_source_tag
from roadflow.settings import Settings


def compute_route_completeness(
    assignments: DataFrame, spans: DataFrame, traffic: DataFrame, settings: Settings
) -> DataFrame:
    """Count usable, rejected, not yet expected and missing months per route and year.

    ``traffic`` is all current traffic. Each counter-year is aggregated to a 12-bit mask of the
    months that have a row, so absent months can be counted without generating rows for them.
    """
    reported = (
        traffic.where(settings.traffic_history.contains())
        .groupBy("point_id", "year")
        .agg(
            count_if(is_usable(settings.min_coverage)).alias("usable"),
            expr("bit_or(shiftleft(1, month - 1))").alias("with_row"),
        )
    )
    start_column = "first_data_with_quality_metrics"
    months_to_start = (year(start_column) - col("year")) * 12 + month(start_column) - 1
    n_reported = bit_count("with_row")
    n_not_started = expr("bit_count(~with_row & (shiftleft(1, early_months) - 1))")
    return (
        assignments.join(spans, "point_id", "left")
        .withColumn("year", explode(lit(list(settings.traffic_years))))
        .withColumn("early_months", least(greatest(months_to_start, lit(0)), lit(12)))
        .join(reported, ["point_id", "year"], "left")
        .fillna(0, ["usable", "with_row"])
        .groupBy("route_id", "year")
        .agg(
            count("*").alias("n_points"),
            F.sum("usable").alias("n_usable"),
            F.sum(n_reported - col("usable")).alias("n_rejected"),
            F.sum(n_not_started).alias("n_not_started"),
            F.sum(12 - n_reported - n_not_started).alias("n_missing"),
        )
    )


def find_gaps(
    assignments: DataFrame, usable_traffic: Monthly, season_months: Sequence[int]
) -> DataFrame:
    """Find each counter's runs of consecutive months without a usable value."""
    return _find_month_runs(
        assignments, usable_traffic, "figure IS NULL", season_months
    )


def find_closures(
    assignments: DataFrame, usable_traffic: Monthly, season_months: Sequence[int]
) -> DataFrame:
    """Find runs of consecutive months in which a working counter recorded zero traffic."""
    return _find_month_runs(assignments, usable_traffic, "figure <=> 0", season_months)


def _find_month_runs(
    assignments: DataFrame,
    usable_traffic: Monthly,
    condition: str,
    season_months: Sequence[int],
) -> DataFrame:
    """Find maximal runs of months whose ``figure`` satisfies a SQL condition, over whole years.

    A run starts at a match whose previous month does not match, and ends where the next does not.
    """
    month_numbers = usable_traffic.calendar.month_numbers()
    mdt_sql = f"coalesce(mdt, array_repeat(NULL, {len(month_numbers)}))"

    def build_boundaries_sql(offset: int) -> str:
        is_boundary = f"inside[at] AND get(inside, at + {offset}) IS NOT TRUE"
        return f"filter(sequence({month_numbers[0]}, {month_numbers[-1]}), (number, at) -> {is_boundary})"

    season_sql = ", ".join(map(str, season_months))
    summer_months = expr(
        f"filter(sequence(opens, closes), n -> n % 12 + 1 IN ({season_sql}))"
    )
    return (
        assignments.join(usable_traffic.as_arrays(), "point_id", "left")
        .selectExpr("*", f"transform({mdt_sql}, figure -> {condition}) AS inside")
        .selectExpr(
            "*",
            f"{build_boundaries_sql(-1)} AS opens",
            f"{build_boundaries_sql(1)} AS closes",
        )
        .selectExpr("point_id", "route_id", "inline(arrays_zip(opens, closes))")
        .select(
            "point_id",
            "route_id",
            month_start(year_of("opens"), month_of("opens")).alias("first_month"),
            month_start(year_of("closes"), month_of("closes")).alias("last_month"),
            expr("closes - opens + 1 AS n_months"),
            size(summer_months).alias("n_summer_months"),
        )
    )


def find_incomplete_fetches(
    route_points: DataFrame,
    watchlist_points: DataFrame,
    traffic_fetches: DataFrame,
    index_fetches: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Find counter-years that were never fetched, or were last fetched before the year ended."""
    requirements = [
        ("traffic", route_points, settings.traffic_years),
        ("index", route_points, settings.index_years),
        ("traffic", watchlist_points, settings.watchlist_years),
        ("index", watchlist_points, settings.watchlist_years),
    ]
    required_fetches = union_by_name(
        points.select(
            lit(source).alias("source"),
            "point_id",
            explode(lit(list(years))).alias("year"),
        )
        for source, points, years in requirements
    ).distinct()
    latest_fetches = (
        union_with_source_tag(
            {"traffic": traffic_fetches, "index": index_fetches}, "source"
        )
        .groupBy("source", "point_id", "year")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    reason = when(col("last_fetched_at").isNull(), "missing").when(
        year("last_fetched_at") <= col("year"), "provisional"
    )
    return (
        required_fetches.join(latest_fetches, ["source", "point_id", "year"], "left")
        .select("source", "point_id", "year", reason.alias("reason"), "last_fetched_at")
        .where("reason IS NOT NULL")
    )
