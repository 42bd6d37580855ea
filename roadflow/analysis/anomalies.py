"""Data quality checks for values and labels that are individually valid but misleading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, median, try_divide, when

from roadflow.functions.measures import percent_change, volume_ratio
from roadflow.operators.execution import materialize
from roadflow.operators.grid import Monthly
from roadflow.operators.joins import with_group_totals
from roadflow.sources.schemas import INDEX_KEY, TRAFFIC_KEY


def find_inconsistent_indices(indices: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Find current indices whose supplied change differs from the one recomputed from volumes.

    The default tolerance is half a unit in the last published decimal place.
    """
    supplied = col("index_total_p")
    recomputed = percent_change(volume_ratio())
    issue = (
        when(F.abs(supplied - recomputed) > tolerance, "differs")
        .when(supplied.isNull() & recomputed.isNotNull(), "no_index")
        .when(supplied.isNotNull() & recomputed.isNull(), "no_volumes")
    )
    return indices.where(issue.isNotNull()).select(
        *INDEX_KEY,
        supplied.alias("supplied"),
        recomputed.alias("recomputed"),
        issue.alias("issue"),
    )


def find_outliers(
    usable_traffic: DataFrame, factor: float = 2.0, min_years: int = 4
) -> DataFrame:
    """Find values more than ``factor`` times above or below the counter's calendar-month median.

    Closures (zero-traffic months) are excluded. Each window partition has one row per recorded year.
    """
    month_window = Window.partitionBy("point_id", "month")
    mdt, median_mdt = col("mdt"), col("usual_mdt")
    direction = when(mdt > median_mdt * factor, "high").when(
        mdt < median_mdt / factor, "low"
    )
    return (
        usable_traffic.where(mdt > 0)
        .select(
            *TRAFFIC_KEY,
            mdt,
            median(mdt).over(month_window).alias("usual_mdt"),
            count("*").over(month_window).alias("n_years"),
        )
        .withColumn("direction", direction)
        .where((col("n_years") >= min_years) & col("direction").isNotNull())
    )


def find_index_traffic_mismatches(
    usable_traffic: DataFrame, indices: DataFrame, tolerance: float = 10.0
) -> DataFrame:
    """Find months whose index is over ``tolerance`` points from the year-over-year traffic change.

    The supplied index uses only comparable days, so some difference is expected. Large differences
    stand out in comparison tables, which show both years' traffic next to the index.
    """
    previous_year_window = (
        Window.partitionBy("point_id", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        usable_traffic.select(
            *TRAFFIC_KEY,
            "mdt",
            first("mdt").over(previous_year_window).alias("previous_mdt"),
        )
        .where("previous_mdt > 0 AND mdt >= 0")
        .withColumn("mdt_change", percent_change(try_divide("mdt", "previous_mdt")))
        .join(
            indices.selectExpr(*TRAFFIC_KEY, "index_total_p AS index"),
            list(TRAFFIC_KEY),
        )
        .where(F.abs(col("mdt_change") - col("index")) > tolerance)
    )


def find_duplicate_series(usable_traffic: Monthly, min_months: int = 12) -> DataFrame:
    """Find counters with identical monthly traffic series and at least ``min_months`` above 0.

    These are likely one counter under two ids and would be double-counted in an index. Grouping by
    the whole series avoids pairwise comparison; ``first_point_id`` identifies each group.
    """
    series = usable_traffic.as_arrays("count_if(mdt > 0) AS n_months")
    return (
        with_group_totals(
            materialize(series.where(col("n_months") >= min_months)),
            ["mdt"],
            count("*").alias("n_points"),
            F.min("point_id").alias("first_point_id"),
        )
        .where("n_points > 1")
        .drop("mdt")
    )


def find_label_collisions(points: DataFrame) -> DataFrame:
    """Find counters that share the same ``roster``, ``area`` and ``point_label``."""
    return with_group_totals(
        materialize(points.select("roster", "point_id", "area", "point_label")),
        ["roster", "area", "point_label"],
        count("*").alias("n_points"),
        F.min("point_id").alias("first_point_id"),
    ).where("n_points > 1")
