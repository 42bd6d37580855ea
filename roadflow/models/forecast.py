"""Forecast each counter's summer traffic from the preceding months.

Log traffic is modelled as the sum of three components:

* the counter's seasonal baseline for that calendar month,
* a network-wide effect for that specific month, such as a boom or a lockdown,
* the counter's residual.

A forecast adds the recent network effect to the seasonal baseline, plus the counter's recent
residual scaled by how much residuals persisted into previous summers. Components are estimated
with medians for robustness to outliers. Per-counter components are computed in batches with NumPy,
and shared parameters are estimated by aggregating over all counters.
"""

import statistics
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, posexplode_outer

from roadflow.functions.measures import stable_sum
from roadflow.functions.periods import Calendar
from roadflow.models import numerics
from roadflow.operators.blocks import apply_per_batch
from roadflow.operators.execution import materialize
from roadflow.operators.grid import Monthly

# Number of months before a season used to estimate the recent network effect and residuals.
LEAD_IN_MONTHS = 5
# Larger residuals indicate road works or faults, and are clipped when fitting persistence.
MAX_DEVIATION = 0.25


def forecast_season(usable: Monthly, points: DataFrame, season: Calendar) -> DataFrame:
    """Return a ``forecast`` for each month of one year's season, for ``points`` with any history.

    ``usable`` must span whole years, ending with the season's year. Only months before the season
    are used for training. The result also includes ``baseline_mdt``, the counter's most recent
    prior value for that calendar month, and ``actual_mdt``.
    """
    month_numbers = usable.calendar.month_numbers()
    positions = [
        month_numbers.index(month_number) for month_number in season.month_numbers()
    ]
    history_sql = f"transform(mdt, (figure, at) -> if(at < {positions[0]} AND figure >= 0, figure, NULL))"
    counters = materialize(
        usable.as_arrays()
        .join(points.select("point_id"), "point_id")
        .selectExpr("point_id", "mdt", f"{history_sql} AS history")
    ).where("array_max(history) IS NOT NULL")

    def build_month_struct(index: int, month: int, position: int) -> Column:
        prior_years_sql = "".join(
            f"history[{i}], " for i in range(position - 12, -1, -12)
        )
        return expr(
            f"""struct({month} AS month, forecasts[{index}] AS forecast,
            coalesce({prior_years_sql}NULL::BIGINT) AS baseline_mdt, mdt[{position}] AS actual_mdt)"""
        )

    month_structs = map(
        build_month_struct, range(len(positions)), season.months, positions
    )
    forecasts = _add_forecasts(counters, positions, len(month_numbers))
    return forecasts.select("point_id", inline(array(*month_structs)))


def _add_forecasts(
    counters: DataFrame, positions: Sequence[int], n_months: int
) -> DataFrame:
    """Add ``forecasts`` for the months at ``positions`` in each counter's ``history``."""
    lags = range(0, positions[0] + 1, 12)
    seasons = [[position - lag for position in positions] for lag in lags]
    lead_ins = [
        list(range(max(start - LEAD_IN_MONTHS, 0), start)) for start, *_ in seasons
    ]

    deviations = apply_per_batch(numerics.off_usual, ["off_usual"], "history")[
        "off_usual"
    ]
    network_effects = _medians_by_position(counters, deviations)
    recent_effects = [
        network_effects[position]
        for position in lead_ins[0]
        if position in network_effects
    ]
    decompose = partial(
        numerics.decompose,
        network=_to_dense_array(network_effects, n_months),
        lead_ins=lead_ins,
        seasons=seasons,
    )
    components = apply_per_batch(
        decompose, ["usual", "shape", "lead_in", "in_season"], "history"
    )
    components = materialize(
        counters.withColumn("parts", components).select(*counters.columns, "parts.*")
    )

    project = partial(
        numerics.project,
        months=[position % 12 for position in positions],
        common_shape=_to_dense_array(
            _medians_by_position(components, col("shape")), 12
        ),
        network_now=statistics.median(recent_effects) if recent_effects else 0.0,
        carry_over=_fit_persistence(components),
    )
    forecasts = apply_per_batch(project, ["forecasts"], "usual", "lead_in")["forecasts"]
    return components.withColumn("forecasts", forecasts)


def _fit_persistence(components: DataFrame) -> float:
    """Return the no-intercept slope of in-season on lead-in residuals, clipped to [0, 1]."""
    clipped = (
        components.selectExpr("inline(arrays_zip(lead_in, in_season))")
        .dropna()
        .selectExpr(
            *[
                f"least(greatest({name}, -{MAX_DEVIATION}), {MAX_DEVIATION}) AS {name}"
                for name in ("lead_in", "in_season")
            ]
        )
    )
    sums = clipped.agg(
        stable_sum("lead_in * in_season"), stable_sum("lead_in * lead_in")
    )
    sum_xy, sum_xx = sums.first()
    return min(max(sum_xy / sum_xx, 0.0), 1.0) if sum_xx else 0.0


def _medians_by_position(counters: DataFrame, log_values: Column) -> dict[int, float]:
    """Return the median across counters for each array position with at least one value.

    Spark's exact median keeps a count per distinct value. Rounding limits these to a few thousand
    regardless of the number of counters and, unlike a sketch, does not depend on row order.
    """
    values = counters.select(
        posexplode_outer(log_values).alias("place", "value")
    ).dropna()
    counts = values.groupBy("place", expr("rint(value * 1000) / 1000 AS value")).count()
    return dict(
        counts.groupBy("place").agg(expr("percentile(value, 0.5, count)")).collect()
    )


def _to_dense_array(values: dict[int, float], length: int) -> np.ndarray:
    """Convert a position-to-value mapping to a dense array, filling missing positions with 0."""
    return np.array([values.get(position, 0.0) for position in range(length)])
