"""Seasonal traffic profiles per counter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from roadflow.functions.periods import ALL_MONTHS
from roadflow.operators.grid import Monthly


def seasonal_profiles(monthly_traffic: Monthly, points: DataFrame) -> DataFrame:
    """Return ``points`` with their twelve monthly traffic ``shares`` and their traffic ``total``.

    Each month's traffic is averaged across years. Counters with a missing calendar month or no
    traffic at all have no profile and are excluded.
    """
    mean_columns = [f"mean_{month}" for month in ALL_MONTHS]
    means = [
        expr(f"avg(mdt) FILTER (WHERE month = {m}) AS mean_{m}") for m in ALL_MONTHS
    ]
    shares = array(*[expr(f"{name} / total") for name in mean_columns])
    return (
        monthly_traffic.where("mdt >= 0")
        .per_member()
        .agg(*means)
        .withColumn("total", expr(" + ".join(mean_columns)))
        .where("total > 0")
        .select("point_id", shares.alias("shares"), "total")
        .join(points, "point_id")
    )
