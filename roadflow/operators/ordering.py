"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from roadflow.operators.execution import materialize
from roadflow.operators.joins import with_group_totals

RANGE_NO = "_range_no"
POSITION_IN_RANGE = "_place_in_range"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1


def ascending(order: Sequence[Column | str]) -> list[Column]:
    """Build sort keys in the order used by all outputs: ascending, with nulls last."""
    return [asc_nulls_last(key) for key in order]


def sorted_ranges(
    df: DataFrame, order: Sequence[Column | str], n_ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` into partitions of similar size, ``n_ranges`` if given.

    Adds :data:`RANGE_NO` and :data:`POSITION_IN_RANGE`, both zero-based. Spark resamples the range
    bounds whenever it runs a plan, so the result is materialised to keep them stable.
    """
    sort_keys = ascending(order)
    partition_args = [n_ranges, *sort_keys] if n_ranges else sort_keys
    ranges = df.repartitionByRange(*partition_args).sortWithinPartitions(*sort_keys)
    return materialize(
        ranges.withColumns(
            {
                RANGE_NO: spark_partition_id(),
                POSITION_IN_RANGE: monotonically_increasing_id().bitwiseAND(
                    _ROW_COUNTER_MASK
                ),
            }
        )
    )


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order`` and add ``position``, a one-based global row number.

    Only the row count of each partition is collected to the driver.
    """
    ranges = sorted_ranges(df, order)
    sizes = dict(ranges.groupBy(RANGE_NO).count().collect())
    preceding_sizes = (
        sizes.get(range_no, 0) for range_no in range(max(sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=1)))
    position = get(offsets, RANGE_NO) + col(POSITION_IN_RANGE)
    return ranges.withColumn("position", position).drop(RANGE_NO, POSITION_IN_RANGE)


def with_position_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a one-based row number per group. Large groups span many partitions."""
    numbered = with_position(df, [*keys, *order])
    return (
        with_group_totals(numbered, keys, F.min("position").alias("_group_start"))
        .withColumn("position", col("position") - col("_group_start") + 1)
        .drop("_group_start")
    )
