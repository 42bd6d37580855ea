"""Build SCD Type 2 version histories with validity periods from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from roadflow.operators.execution import materialize
from roadflow.operators.joins import lookup_join
from roadflow.operators.ordering import RANGE_NO, sorted_ranges
from roadflow.operators.sizing import MAX_ROWS_PER_KEY, CountedRows, split_hot_keys


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    max_rows_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Return one row per run of consecutive equal ``values`` in each key's observations.

    The output has the keys, ``version_no``, the values, ``valid_from``, ``valid_to`` (null for the
    current version) and ``n_observations``. Rows with the same key and time must be exact
    duplicates and are counted once. Comparisons are null-safe.

    A key that may exceed ``max_rows_per_key`` rows is range-partitioned by time across tasks, and
    its runs are merged across range boundaries. Both paths give the same result, so rows are
    counted by the first key column only, which is much cheaper than counting by the full key.
    The counts also bound the number of rows per task.
    """
    observations_df = df.select(
        *keys, col(time_col).alias("_time"), struct(*values).alias("_values")
    )
    small, hot = split_hot_keys(observations_df, keys[0], max_rows_per_key)
    versions_df = _versions_of_small_keys(small, keys)
    if hot.n_rows:
        versions_df = versions_df.unionByName(_versions_of_hot_keys(hot, keys))
    return versions_df.select(
        *keys, "version_no", "_values.*", "valid_from", "valid_to", "n_observations"
    )


def _versions_of_small_keys(seen: CountedRows, keys: Sequence[str]) -> DataFrame:
    """Build versions, reusing one shuffle by key for deduplication and all later steps."""
    return _runs(seen.dealt_by(keys[0]).distinct(), keys)


def _versions_of_hot_keys(seen: CountedRows, keys: Sequence[str]) -> DataFrame:
    """Find the runs in each time range, then renumber and merge them across range boundaries."""
    partition_cols = [*keys, RANGE_NO]
    distinct_df = seen.dealt_by(*keys, "_time").distinct()
    runs_df = materialize(
        _runs(
            sorted_ranges(distinct_df, [*keys, "_time"], seen.n_tasks), partition_cols
        )
    )

    ranges_df = runs_df.groupBy(*partition_cols).agg(
        count("*").alias("_n_runs"),
        F.min("valid_from").alias("_start"),
        min_by("_values", "version_no").alias("_opening"),
        max_by("_values", "version_no").alias("_closing"),
    )
    range_window = Window.partitionBy(*keys).orderBy(RANGE_NO)
    continues_run = (
        col("_opening").eqNullSafe(lag("_closing").over(range_window)).cast("int")
    )
    offsets_df = ranges_df.withColumn("_n_new", col("_n_runs") - continues_run).select(
        *partition_cols,
        (F.sum("_n_new").over(range_window) - col("_n_runs")).alias("_offset"),
        lead("_start").over(range_window).alias("_next_start"),
    )

    return (
        lookup_join(runs_df, offsets_df, partition_cols, "inner")
        .groupBy(
            *keys, (col("version_no") + col("_offset")).alias("version_no"), "_values"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "_next_start"), RANGE_NO).alias("valid_to"),
            F.sum("n_observations").alias("n_observations"),
        )
    )


def _runs(seen: DataFrame, part: Sequence[str]) -> DataFrame:
    """Find runs of equal values, partitioned by ``part``. Each partition must fit in one task."""
    time_window = Window.partitionBy(*part).orderBy("_time")
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts_df = seen.withColumns(
        {
            "_repeats": col("_values").eqNullSafe(lag("_values").over(time_window)),
            "_place": row_number().over(time_window),
            "_end": count("*").over(unbounded_window) + 1,
        }
    ).where(~col("_repeats"))
    next_run_position = coalesce(lead("_place").over(time_window), "_end")
    return run_starts_df.select(
        *part,
        row_number().over(time_window).cast("bigint").alias("version_no"),
        "_values",
        col("_time").alias("valid_from"),
        lead("_time").over(time_window).alias("valid_to"),
        (next_run_position - col("_place")).alias("n_observations"),
    )
