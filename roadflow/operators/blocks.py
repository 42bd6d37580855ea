"""Process groups of any size with NumPy in bounded-size blocks, and sum the results."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from roadflow.operators.joins import with_group_totals


def pack_blocks(
    df: DataFrame, keys: Sequence[str], row_id: str, item: Column, block_size: int
) -> DataFrame:
    """Hash-partition each group into blocks of about ``block_size`` rows.

    Returns one row per block: the keys, ``group_size``, ``block`` and the sorted array ``items``.
    Rows are assigned by a hash of ``row_id``, which must be unique within a group, so the blocks
    do not depend on how the input is partitioned. ``df`` is read twice.
    """
    with_sizes = with_group_totals(df, keys, count("*").alias("group_size"))
    block = pmod(xxhash64(row_id), ceil(col("group_size") / block_size))
    return with_sizes.groupBy(*keys, "group_size", block.alias("block")).agg(
        sort_array(collect_list(item)).alias("items")
    )


def apply_per_block(func: Callable, *columns: Column | str) -> Column:
    """Apply a vector-valued NumPy function to each row's ``columns``, in Arrow batches."""

    def process_batch(*batches: pd.Series) -> pd.Series:
        return pd.Series([func(*values) for values in zip(*batches)], dtype=object)

    return pandas_udf(process_batch, "array<double>")(*columns)


def apply_per_batch(func: Callable, fields: Sequence[str], *columns: str) -> Column:
    """Apply a NumPy function to batches of rows and return a struct with the given ``fields``.

    Each input column holds equal-length vectors. ``func`` receives one matrix per column, with NaN
    for null, and returns a list with one matrix per field. A row's results must not depend on the
    other rows in its batch.
    """

    def process_batch(*batches: pd.Series) -> pd.DataFrame:
        matrices = func(*[np.array(batch.tolist(), dtype=float) for batch in batches])
        return pd.DataFrame(
            {name: list(matrix) for name, matrix in zip(fields, matrices)}
        )

    return pandas_udf(
        process_batch, ", ".join(f"{name} array<double>" for name in fields)
    )(*columns)


def sum_vectors(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum equal-length arrays element-wise within each group."""
    return (
        df.select(*keys, posexplode(column).alias("_place", "_value"))
        .groupBy(*keys, "_place")
        .agg(F.sum("_value").alias("_value"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("_place", "_value")))["_value"].alias(column)
        )
    )
