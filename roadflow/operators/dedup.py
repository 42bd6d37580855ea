"""Deduplication that keeps one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadflow.operators.sizing import MAX_ROWS_PER_KEY, split_hot_keys


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key. See :func:`last_per_key`."""
    return _extreme_per_key(rows, keys, order, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` for each key, preserving nulls in other columns.

    ``order`` must not be null, and rows that tie on it must be exact duplicates. This uses an
    aggregation rather than a window: each task shuffles one row per key however often the key
    repeats, and columns unused downstream are pruned from the scan.
    """
    return _extreme_per_key(rows, keys, order, "max_by")


def last_per_key_in_bulk(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    only: DataFrame | None = None,
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Apply :func:`last_per_key` to a large stored table in which most keys have very few rows.

    Map-side aggregation would combine little, widen every row and hold a whole input split in
    memory. Instead, the rows are counted eagerly and repartitioned, unaggregated, by the first key
    column into tasks of bounded size. Only hot values of that column, with more than
    ``max_rows_per_key`` rows, are pre-aggregated. If ``only`` is given, the result is filtered to
    its values of that column, reusing the same shuffle.
    """
    partition_key = keys[0]
    regular, hot = split_hot_keys(rows, partition_key, max_rows_per_key)

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = last_per_key(df, keys, order)
        if only is None:
            return latest
        # A semi join would be pushed below the shuffle and need an extra shuffle of its own.
        return latest.join(
            only.select(partition_key)
            .repartition(regular.n_tasks, partition_key)
            .distinct(),
            partition_key,
        )

    regular_latest = deduplicate(regular.dealt_by(partition_key))
    return (
        regular_latest.unionByName(deduplicate(hot.rows))
        if hot.n_rows
        else regular_latest
    )


def _extreme_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # A single order column is not wrapped in a struct, so numeric rows use hash aggregation
    # and avoid a sort.
    order_sql = ", ".join(f"`{name}`" for name in order)
    aggregates = [
        expr(f"{agg_func}(`{name}`, ({order_sql})) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates)
