"""Helpers to union DataFrames, pivot rows into columns and aggregate rows into lists."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from roadflow.functions.text import fill_missing_text


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(
    dfs_by_source: Mapping[object, DataFrame], tag_col: str
) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a column ``tag_col`` with each row's source."""
    return union_by_name(
        df.select(lit(source).alias(tag_col), "*")
        for source, df in dfs_by_source.items()
    )


def spread(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    output_cols: Mapping[str, tuple[str, object]],
) -> DataFrame:
    """Pivot to one row per key. Input rows must be unique by ``keys`` and ``pivot_col``.

    ``output_cols`` maps each output column to its measure and ``pivot_col`` value, for example
    ``{"mdt_2022": ("mdt", 2022)}``. The output schema never depends on the data, and this takes
    one aggregation where ``pivot`` takes two.
    """
    return df.groupBy(*keys).agg(
        *[
            F.max(when(col(pivot_col) == value, col(measure))).alias(name)
            for name, (measure, value) in output_cols.items()
        ]
    )


def move_column_before(df: DataFrame, column: str, before: str) -> DataFrame:
    """Move ``column`` directly in front of the column ``before``."""
    columns = [name for name in df.columns if name != column]
    columns.insert(columns.index(before), column)
    return df.select(*columns)


def collect_distinct_in_order(
    df: DataFrame, keys: Sequence[str], order_col: str, output_cols: Mapping[str, str]
) -> DataFrame:
    """Return ``n_rows`` and comma-separated lists of distinct string values for each group.

    ``output_cols`` maps each output column to its source column. Values are sorted by their
    minimum ``order_col``, and null is written as ``NA``. Values are deduplicated before they are
    collected, so a task holds no more than the list it outputs.
    """
    source_cols = list(output_cols.values())
    distinct_values_df = (
        df.unpivot([*keys, order_col], source_cols, "_source", "_value")
        .groupBy(*keys, "_source", "_value")
        .agg(F.min(order_col).alias("_first_seen"), count("*").alias("_n_rows"))
    )

    def mask_by_source(source_col: str, value: Column) -> Column:
        return when(col("_source") == source_col, value)

    def concat_values(source_col: str) -> Column:
        entry = struct("_first_seen", fill_missing_text("_value").alias("text"))
        return array_join(
            sort_array(collect_list(mask_by_source(source_col, entry)))["text"], ", "
        )

    return distinct_values_df.groupBy(*keys).agg(
        F.sum(mask_by_source(source_cols[0], col("_n_rows"))).alias("n_rows"),
        *[
            concat_values(source_col).alias(name)
            for name, source_col in output_cols.items()
        ],
    )
