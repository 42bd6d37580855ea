"""Summary statistics for traffic at all points, on and off the routes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from roadflow.analysis.figures import ALL_DAYS, is_monthly
from roadflow.functions.measures import nan_to_null
from roadflow.functions.periods import ALL_MONTHS, days_in_month

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 15 registers give distinct counts a standard error of about 0.6 percent.
SKETCH_BITS = 15


def compute_summer_daily_traffic(
    usable_traffic: DataFrame, season_months: Sequence[int]
) -> DataFrame:
    """Compute mean daily traffic per point for each complete summer, and its year if complete."""

    def day_weighted_mean(months: Sequence[int]) -> Column:
        days = when(col("month").isin(*months), col("days"))
        return when(count(days) == len(months), F.sum(days * col("mdt")) / F.sum(days))

    return (
        usable_traffic.where("month BETWEEN 1 AND 12")
        .withColumn("days", days_in_month("year", "month"))
        .groupBy("point_id", "year")
        .agg(
            day_weighted_mean(season_months).alias("summer_mdt"),
            day_weighted_mean(ALL_MONTHS).alias("annual_mdt"),
        )
        .where("summer_mdt IS NOT NULL")
        .withColumn("summer_ratio", try_divide("summer_mdt", "annual_mdt"))
    )


def compute_traffic_quantiles(
    usable_traffic: DataFrame, points: DataFrame
) -> DataFrame:
    """Estimate monthly traffic quantiles on and off the routes, using mergeable sketches."""
    approx_quantiles = percentile_approx(
        "mdt", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        usable_traffic.join(points.select("point_id", "on_route"), "point_id")
        .groupBy("on_route", "year", "month")
        .agg(count("*").alias("n_points"), approx_quantiles.alias("quantiles"))
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def estimate_reporting_point_counts(index_fetches: DataFrame) -> DataFrame:
    """Estimate how many distinct points ever reported an index, per month, per year and overall.

    HyperLogLog sketches are built once per month from the raw rows, then merged for the rollups.
    """
    has_index = is_monthly(ALL_DAYS) & nan_to_null("index_total_p").isNotNull()
    level = (
        when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .otherwise("all")
    )
    return (
        index_fetches.where(has_index)
        .groupBy("year", "month")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("point_id"), SKETCH_BITS).alias("points"),
        )
        .rollup("year", "month")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("points")).alias("n_points"),
        )
        .select("level", "year", "month", "n_rows", "n_points")
    )


def compute_control_totals(df: DataFrame, index_names: Sequence[str] = ()) -> DataFrame:
    """Return one row of control totals for an output: row count, traffic sum and index sum.

    A sum is null unless the output has a matching numeric column: ``mdt`` for traffic, or one of
    ``index_names`` for the index.
    """

    def build_sum_sql(names: Sequence[str]) -> str:
        numeric_columns = (
            name
            for name, dtype in df.dtypes
            if name.lower() in names and dtype != "string"
        )
        return f"sum({next(numeric_columns, 'NULL')})"

    return df.selectExpr(
        "count(*) AS n_rows",
        f"bigint({build_sum_sql(['mdt'])}) AS mdt_sum",
        f"double({build_sum_sql(index_names)}) AS index_sum",
    )
