"""Counter-level comparisons for the focus month: busiest per route and year over year.

``panel`` is always a roster's panel filtered to the focus month of one or more years. Counters
are ranked within their ``area``, which for route counters is the route name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, first

from roadflow.operators.execution import materialize
from roadflow.operators.ranking import top_per_group
from roadflow.operators.reshape import spread, union_with_source_tag


def busiest(panel: DataFrame) -> DataFrame:
    """Return the highest-traffic rows per area and year, among rows with a non-null index."""
    return top_per_group(panel.where("index IS NOT NULL"), ["area", "year"], "mdt")


def compare_years(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per counter, with ``mdt_<year>`` and ``index_<year>`` for each year."""
    pivot_columns = {
        f"{name}_{year}": (name, year) for year in years for name in ("mdt", "index")
    }
    return spread(panel, ["point_id", "point_label", "area"], "year", pivot_columns)


def compare_busiest_points(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return :func:`compare_years` rows for the :func:`busiest` counters of the last year."""
    candidates = compare_years(panel, years).where(f"index_{years[-1]} IS NOT NULL")
    busiest_points = top_per_group(candidates, ["area"], f"mdt_{years[-1]}")
    return busiest_points.select(col("area").alias("route_name"), "*").drop("area")


def get_busiest_by_year(panel: DataFrame) -> DataFrame:
    """Return each year's :func:`busiest`, with prior-year values and whether they were top then."""
    previous_year_window = (
        Window.partitionBy("point_id").orderBy("year").rangeBetween(-1, -1)
    )
    with_previous = panel.select(
        "year",
        "area",
        "point_id",
        "point_label",
        "mdt",
        "index",
        first("mdt").over(previous_year_window).alias("previous_mdt"),
        first("index").over(previous_year_window).alias("previous_index"),
    )
    return busiest(with_previous).withColumn(
        "won_previous", count("*").over(previous_year_window) > 0
    )


def get_busiest_and_pinned(panel: DataFrame, pins: DataFrame) -> DataFrame:
    """Return one year's :func:`busiest`, plus the remaining pinned counters with a null index."""
    busiest_points = materialize(busiest(panel))
    pinned_points = (
        panel.join(pins.distinct(), "point_id", "semi")
        .join(busiest_points, "point_id", "anti")
        .select("area", "point_id", "point_label", "mdt")
    )
    return union_with_source_tag({False: busiest_points, True: pinned_points}, "pinned")
