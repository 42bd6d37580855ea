"""Gap-filled monthly series, and panels that join them with indices.

A series has one row per point, ``year`` and ``month``, with ``point_label``, ``area`` and ``mdt``.
A panel is a series left-joined with each month's :func:`index_measures`. The series determines
which months are present, and a month can have an index even when its ``mdt`` is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadflow.functions.periods import Calendar, month_name, overlay_date
from roadflow.operators.grid import Monthly
from roadflow.operators.reshape import spread
from roadflow.sources.schemas import TRAFFIC_KEY


def monthly_mdt(traffic: DataFrame, calendar: Calendar) -> Monthly:
    """Select ``mdt`` from the current traffic records for the given calendar."""
    return Monthly(traffic.select(*TRAFFIC_KEY, "mdt"), "point_id", calendar)


def index_measures(indices: DataFrame, calendar: Calendar) -> Monthly:
    """Select the current percent change (as ``index``), ratio and volumes for the calendar."""
    measures = (
        "index_total",
        "index_total_p AS index",
        "base_volume",
        "calculation_volume",
    )
    return Monthly(indices.selectExpr(*TRAFFIC_KEY, *measures), "point_id", calendar)


def with_indices(series: DataFrame, indices: Monthly) -> DataFrame:
    """Build a panel by left-joining indices to an existing series, such as a saved one."""
    return series.join(indices.rows, list(TRAFFIC_KEY), "left")


def build_route_series_table(series: DataFrame) -> DataFrame:
    """Convert the route series to its output schema, overlaying all years on one date axis."""
    return series.select(
        col("area").alias("route_name"),
        "point_id",
        "point_label",
        "year",
        overlay_date("month").alias("month_date"),
        "mdt",
    )


def build_watchlist_series_table(series: DataFrame) -> DataFrame:
    """Convert the watchlist series to its output schema, overlaying all years on one date axis."""
    return series.select(
        "point_id",
        "point_label",
        "area",
        "year",
        overlay_date("month").alias("month_date"),
        "mdt",
    )


def series_from_table(table: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert a saved route or watchlist table back to a series, filtered to ``calendar``."""
    series = table.withColumnRenamed("route_name", "area")
    return series.withColumn("month", F.month("month_date")).where(calendar.contains())


def pivot_by_month(series: DataFrame, last_month: int) -> DataFrame:
    """Pivot to one row per point and year, with columns for January through ``last_month``."""
    keys = [name for name in series.columns if name not in ("month", "mdt")]
    pivot_columns = {
        month_name(month): ("mdt", month) for month in range(1, last_month + 1)
    }
    return spread(series, keys, "month", pivot_columns)
