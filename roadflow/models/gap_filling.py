"""Impute a counter's missing months from the other counters on its route.

Within a route, traffic is modelled as a level per counter times a factor per month, such that
estimates and observations have equal sums for every counter and for every month. The factors
determine the levels, so a route has one unknown per month regardless of its number of counters.
The factors are fitted with Newton's method, which, unlike iterative proportional fitting,
converges quickly even when counters barely overlap.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    col,
    expr,
    flatten,
    lit,
)

from roadflow.functions.periods import month_of, year_of
from roadflow.models import numerics
from roadflow.operators.blocks import sum_vectors, pack_blocks, apply_per_block
from roadflow.operators.execution import materialize, materialize_sized
from roadflow.operators.grid import Monthly
from roadflow.operators.joins import lookup_join, salted_lookup_join

BLOCK_SIZE = 20_000


def estimate_months(
    usable: Monthly, assignments: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return an ``estimate`` for each observed counter in every month with data on its route.

    Observations are the positive ``mdt`` values, over whole years. The estimate is null when no
    chain of overlapping counters connects the counter to the month.
    """
    month_numbers = usable.calendar.month_numbers()
    counters = materialize(
        usable.where("mdt > 0")
        .as_arrays(
            "sum(mdt) AS total", f"min(month_number) - {month_numbers[0]} AS first_seen"
        )
        .join(assignments, "point_id")
        .withColumn("cells", expr("transform(mdt, figure -> coalesce(figure, 0))"))
        .drop("mdt")
    )

    observed_factors = (
        "zip_with(cells, log_factors, (mdt, factor) -> if(mdt > 0, exp(factor), 0))"
    )
    route_fits = _fit_routes(counters, len(month_numbers), block_size)
    return (
        salted_lookup_join(counters, route_fits, ["route_id"], "point_id")
        .selectExpr(
            "point_id",
            "route_id",
            f"total / aggregate({observed_factors}, 0D, (so_far, factor) -> so_far + factor) AS level",
            "anchors[first_seen] AS anchor",
            "arrays_zip(cells, log_factors, anchors) AS months",
        )
        .selectExpr("*", "posexplode(months) AS (place, cell)")
        .where("cell.anchors >= 0")
        .withColumn("number", col("place") + month_numbers[0])
        .select(
            "point_id",
            year_of("number").alias("year"),
            month_of("number").alias("month"),
            "route_id",
            expr("nullif(cell.cells, 0) AS mdt"),
            expr(
                "if(cell.anchors = anchor, level * exp(cell.log_factors), NULL) AS estimate"
            ),
        )
    )


def _fit_routes(counters: DataFrame, n_months: int, block_size: int) -> DataFrame:
    """Fit each route's ``log_factors`` and label each month's connected component in ``anchors``."""
    blocks = pack_blocks(counters, ["route_id"], "point_id", col("cells"), block_size)
    blocks = materialize(
        blocks.select("route_id", "group_size", flatten("items").alias("cells"))
    )
    is_single_block = col("group_size") <= block_size

    fit = apply_per_block(partial(numerics.fit_block, n_months=n_months), "cells")
    small_route_fits = (
        blocks.where(is_single_block)
        .withColumn("fit", fit)
        .select(
            "route_id",
            F.slice("fit", 1, n_months).alias("log_factors"),
            F.slice("fit", n_months + 1, n_months).alias("anchors"),
        )
    )
    large_routes = blocks.where(~is_single_block)
    return (
        small_route_fits
        if large_routes.isEmpty()
        else small_route_fits.unionByName(_fit_across_blocks(large_routes, n_months))
    )


def _fit_across_blocks(blocks: DataFrame, n_months: int) -> DataFrame:
    """Fit routes that span multiple blocks, summing the per-block moments at each Newton step."""
    blocks = materialize(blocks)
    initial_log_factors = array_repeat(lit(0.0), n_months).alias("log_factors")
    route_fits = (
        blocks.select("route_id").distinct().select("route_id", initial_log_factors)
    )
    anchors = apply_per_block(
        partial(numerics.linked_months, n_months=n_months), "moments"
    )
    for _ in range(numerics.MAX_STEPS):
        moments = lookup_join(blocks, route_fits, ["route_id"]).select(
            "route_id",
            apply_per_block(numerics.fit_moments, "cells", "log_factors").alias(
                "moments"
            ),
        )
        route_fits = materialize_sized(
            sum_vectors(moments, ["route_id"], "moments")
            .join(route_fits.select("route_id", "log_factors"), "route_id")
            .withColumn("anchors", anchors)
            .withColumn(
                "step", apply_per_block(numerics.newton_step, "moments", "anchors")
            )
            .select(
                "route_id",
                expr(
                    "zip_with(log_factors, step, (old, change) -> old + change) AS log_factors"
                ),
                "anchors",
                (array_max("step") - array_min("step")).alias("moved"),
            )
        )
        if route_fits.where(col("moved") > numerics.TOLERANCE).isEmpty():
            return route_fits.drop("moved")
    raise ArithmeticError(f"month factors did not settle in {numerics.MAX_STEPS} steps")
