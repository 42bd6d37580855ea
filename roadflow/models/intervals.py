"""Bootstrap confidence intervals for the sampling uncertainty of a traffic index."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    xxhash64,
    zip_with,
)

from roadflow.functions.measures import percent_change, pooled_index
from roadflow.models.numerics import resampled_totals
from roadflow.operators.blocks import sum_vectors, apply_per_block
from roadflow.operators.execution import materialize
from roadflow.operators.joins import lookup_join, with_group_totals
from roadflow.operators.ordering import with_position

MIN_POINTS = 10
RESAMPLES = 999
BLOCK_SIZE = 2000

_GROUP_KEYS = ["route_id", "year"]


def index_intervals(
    volumes: DataFrame, confidence: float = 0.95, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute bootstrap intervals for the yearly summer index, per route and network-wide.

    ``volumes`` has one row per counter and year. Counters without base traffic are excluded, as
    are groups smaller than :data:`MIN_POINTS`. Network-wide rows have a null ``route_id``.

    Each resample has the size of its group and is drawn with replacement from the whole group.
    Counters are processed in blocks of ``block_size``, which does not affect the distribution.
    Seeds are derived from the group keys, so task retries and reruns draw the same resamples.
    """
    route_and_network_ids = explode(array("route_id", lit(None)))
    valid_volumes = materialize(volumes.where("base_volume > 0"))
    valid_volumes = valid_volumes.withColumn("route_id", route_and_network_ids)

    resample = partial(resampled_totals, block_size=block_size, n_resamples=RESAMPLES)
    totals = apply_per_block(
        resample, flatten("pairs"), xxhash64(*_GROUP_KEYS), "block", "group_size"
    )
    blocks = _pack_full_blocks(valid_volumes, block_size).select(
        *_GROUP_KEYS, totals.alias("totals")
    )

    base_totals = F.slice("totals", 1, RESAMPLES)
    calculation_totals = F.slice("totals", RESAMPLES + 1, RESAMPLES)
    ratios = sort_array(
        zip_with(calculation_totals, base_totals, lambda calc, base: calc / base)
    )
    tail_rank = max(round((RESAMPLES + 1) * (1 - confidence) / 2), 1)
    bounds = (
        sum_vectors(blocks, _GROUP_KEYS, "totals")
        .withColumn("ratios", ratios)
        .select(
            *_GROUP_KEYS,
            percent_change(element_at("ratios", tail_rank)).alias("low"),
            percent_change(element_at("ratios", -tail_rank)).alias("high"),
        )
    )
    estimates = valid_volumes.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("n_points"), pooled_index().alias("index")
    )
    return lookup_join(estimates, bounds, _GROUP_KEYS, "inner")


def _pack_full_blocks(volumes: DataFrame, block_size: int) -> DataFrame:
    """Pack each large enough group's volume ``pairs`` into blocks; only the last may be partial."""
    numbered = with_position(volumes, [*_GROUP_KEYS, "point_id"])
    group_stats = count("*").alias("group_size"), F.min("position").alias("group_start")
    pair = array("base_volume", "calculation_volume")
    block = expr(f"(position - group_start) DIV {block_size} AS block")
    return (
        with_group_totals(numbered, _GROUP_KEYS, *group_stats)
        .where(col("group_size") >= MIN_POINTS)
        .groupBy(*_GROUP_KEYS, "group_size", block)
        .agg(sort_array(collect_list(pair)).alias("pairs"))
    )
