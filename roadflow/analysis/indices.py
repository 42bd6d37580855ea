"""Volume-weighted year-over-year change for routes, counties and the whole network.

Unless stated otherwise, ``indices`` has one row per counter, year and month, with ``route_id``,
``base_volume`` and ``calculation_volume``. All results derive from sums of those volumes, which
are partially aggregated before the shuffle, so large routes do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from roadflow.analysis.figures import WEEKDAYS, WEEKENDS
from roadflow.functions.measures import (
    percent_change,
    pooled_index,
    volume_index,
    volume_ratio,
    volume_sum,
    volume_sums,
)
from roadflow.functions.periods import index_period, month_name
from roadflow.functions.products import compounded_ratio, rounded_compound_change
from roadflow.operators.execution import materialize
from roadflow.operators.joins import with_group_totals
from roadflow.operators.ordering import ascending
from roadflow.sources.schemas import TRAFFIC_KEY

_RATIO_VOLUME_COLUMNS = ("calculation_volume", "base_volume")


def index_columns(months: Sequence[int]) -> list[str]:
    """Return an index table's measure columns: one per season month, then ``summer``."""
    return [*map(month_name, months), "summer"]


def build_index_table(
    indices: DataFrame, keys: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Compute each season month's index and the pooled index per key and ``index_period``."""
    monthly_aggs = [
        pooled_index(f"month = {month}").alias(month_name(month)) for month in months
    ]
    return (
        indices.groupBy(*keys, "year")
        .agg(*monthly_aggs, pooled_index().alias("summer"))
        .select(*keys, index_period(), *index_columns(months))
    )


def route_index_table(
    indices: DataFrame, routes: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Build the per-route index table, with route names left-joined from ``routes``."""
    return (
        build_index_table(indices, ["route_id"], months)
        .join(routes.select("route_id", "route_name"), "route_id", "left")
        .select("route_id", "route_name", "index_period", *index_columns(months))
    )


def route_index_export(table: DataFrame) -> DataFrame:
    """Sort the route index table by route name and drop the ids for spreadsheet export."""
    return table.orderBy(*ascending(["route_name", "route_id", "index_period"])).drop(
        "route_id"
    )


def network_index_table(indices: DataFrame, months: Sequence[int]) -> DataFrame:
    """Build the index table aggregated over all routes."""
    return build_index_table(indices, [], months)


def sum_volumes_by_route_month(indices: DataFrame) -> DataFrame:
    """Aggregate ``n_rows`` and volumes per route and month. Coarser indices roll up from these."""
    by_month = indices.groupBy("route_id", "year", "month")
    return by_month.agg(count("*").alias("n_rows"), *volume_sums())


def sum_volumes_by_point_year(indices: DataFrame) -> DataFrame:
    """Sum the summer base and calculation volumes per counter and year."""
    return indices.groupBy("point_id", "year", "route_id").agg(*volume_sums())


def aggregate_all_levels(indices: DataFrame) -> DataFrame:
    """Compute counts, volumes and indices by route or network and month or season, in one pass."""
    scope = when(grouping("route_id") == 0, "route").otherwise("network")
    time_grain = when(grouping("month") == 0, "month").otherwise("season")
    grouping_sets = [
        ["route_id", "year", "month"],
        ["route_id", "year"],
        ["year", "month"],
        ["year"],
    ]
    return (
        sum_volumes_by_route_month(indices)
        .groupingSets(grouping_sets, "route_id", "year", "month")
        .agg(
            concat_ws("_", scope, time_grain).alias("level"),
            F.sum("n_rows").alias("n_rows"),
            *volume_sums(),
        )
        .select(
            "level",
            "route_id",
            "year",
            "month",
            "n_rows",
            "base_volume",
            "calculation_volume",
            volume_ratio().alias("index_i"),
            volume_index().alias("index_p"),
        )
    )


def compute_chained_point_index(indices: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the compound change, to one decimal, for counters with a ratio in all ``years``."""
    return (
        _pivot_volumes_by_year(indices, ["point_id", "route_id"], years)
        .where(compounded_ratio(*_ratio_factors(years)).isNotNull())
        .select(
            "point_id",
            "route_id",
            rounded_compound_change(*_ratio_factors(years)).alias("index"),
        )
    )


def compute_chained_route_index(indices: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute each route's compound change over every year range with no missing ratios."""
    range_structs = [
        struct(
            lit(first_year - 1).alias("from_year"),
            lit(last_year).alias("to_year"),
            percent_change(
                compounded_ratio(*_ratio_factors(range(first_year, last_year + 1)))
            ).alias("index"),
        )
        for first_year in years
        for last_year in years
        if first_year <= last_year
    ]
    volumes = _pivot_volumes_by_year(indices, ["route_id"], years)
    return volumes.select("route_id", inline(array(*range_structs))).where(
        "index IS NOT NULL"
    )


def _pivot_volumes_by_year(
    indices: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    return indices.groupBy(*keys).agg(
        *[
            volume_sum(column, f"year = {year}").alias(f"{column}_{year}")
            for column in _RATIO_VOLUME_COLUMNS
            for year in years
        ]
    )


def _ratio_factors(years: Sequence[int]) -> list[list[Column]]:
    """Return the yearly numerator and denominator columns from :func:`_pivot_volumes_by_year`."""
    return [
        [col(f"{column}_{year}") for year in years] for column in _RATIO_VOLUME_COLUMNS
    ]


def compute_point_contributions(indices: DataFrame) -> DataFrame:
    """Compute each counter's contribution to its route's summer index and the leave-one-out index."""
    base = col("base_volume")
    calculation = col("calculation_volume")
    route_base = col("route_base")
    route_calculation = col("route_calculation")
    leave_one_out_ratio = try_divide(route_calculation - calculation, route_base - base)
    return with_group_totals(
        materialize(sum_volumes_by_point_year(indices)),
        ["route_id", "year"],
        F.sum(base).alias("route_base"),
        F.sum(calculation).alias("route_calculation"),
    ).select(
        "point_id",
        "year",
        "route_id",
        base,
        calculation,
        try_divide((calculation - base) * 100.0, route_base).alias("contribution"),
        percent_change(leave_one_out_ratio).alias("index_without"),
    )


def compute_matched_panel_index(indices: DataFrame, n_months: int) -> DataFrame:
    """Compute route summer indices overall and for counters with volumes in all ``n_months``."""
    is_complete = col("base_volume").isNotNull() & col("calculation_volume").isNotNull()
    is_matched = F.sum("n_complete").over(Window.partitionBy("point_id")) == n_months
    return (
        indices.groupBy("point_id", "year", "route_id")
        .agg(count_if(is_complete).alias("n_complete"), *volume_sums())
        .withColumn("matched", is_matched)
        .groupBy("route_id", "year")
        .agg(
            count("*").alias("n_points"),
            count_if("matched").alias("n_matched"),
            pooled_index().alias("summer"),
            pooled_index("matched").alias("summer_matched"),
        )
    )


def compute_index_by_county(indices: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the summer index per county, on and off routes. ``indices`` covers all counters."""
    return (
        indices.join(points.select("point_id", "county_name", "on_route"), "point_id")
        .groupBy("county_name", "on_route", "year")
        .agg(
            count_distinct("point_id").alias("n_points"), pooled_index().alias("summer")
        )
    )


def compute_index_by_day_type(indices: DataFrame) -> DataFrame:
    """Compute each route's weekday and weekend summer indices from rows of those two day types."""
    is_weekday = f"day_type = '{WEEKDAYS}'"
    is_weekend = f"day_type = '{WEEKENDS}'"
    volume_column = "calculation_volume"
    return indices.groupBy("route_id", "year").agg(
        pooled_index(is_weekday).alias("weekday_index"),
        pooled_index(is_weekend).alias("weekend_index"),
        try_divide(
            volume_sum(volume_column, is_weekend), volume_sum(volume_column)
        ).alias("weekend_share"),
    )


def compute_index_revisions(published: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each route's summer index between two snapshots, counting new and revised months."""
    volumes = struct("base_volume", "calculation_volume")
    published_volumes = col("published")
    published_ratio = try_divide(
        volume_sum("published.calculation_volume"), volume_sum("published.base_volume")
    )
    baseline = published.select(*TRAFFIC_KEY, volumes.alias("published"))
    return (
        current.join(baseline, list(TRAFFIC_KEY), "left")
        .groupBy("route_id", "year")
        .agg(
            percent_change(published_ratio).alias("summer_published"),
            pooled_index().alias("summer_current"),
            count_if(published_volumes.isNull()).alias("n_new"),
            count_if(
                published_volumes.isNotNull() & ~published_volumes.eqNullSafe(volumes)
            ).alias("n_revised"),
        )
    )
