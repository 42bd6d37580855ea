"""Partition sizing and hot key detection by row count, to bound task size as a table grows."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import lookup_join

MAX_ROWS_PER_KEY = 200_000
ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 2_500_000
# Above this partition count, Spark by default sorts during the shuffle write, which may spill.
_UNSORTED_PARTITIONS = 200


class CountedRows(NamedTuple):
    """A DataFrame of narrow rows and its row count."""

    rows: DataFrame
    n_rows: int

    @property
    def n_tasks(self) -> int:
        """The number of tasks needed to use every core and fit each partition in memory."""
        spark = self.rows.sparkSession
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_tasks = min(spark.sparkContext.defaultParallelism, n_partitions)
        target_tasks = min(
            self.n_rows / ROWS_PER_TASK, max(n_partitions, _UNSORTED_PARTITIONS)
        )
        return math.ceil(max(min_tasks, target_tasks, self.n_rows / MAX_ROWS_PER_TASK))

    def dealt_by(self, *keys: str) -> DataFrame:
        """Hash-partition the rows by ``keys`` into :attr:`n_tasks` partitions."""
        return self.rows.repartition(self.n_tasks, *keys)


def split_hot_keys(
    df: DataFrame, key: str, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> tuple[CountedRows, CountedRows]:
    """Split ``df`` into rows whose ``key`` has at most ``max_rows_per_key`` rows, and the rest.

    Null is treated as a key. Keys are counted eagerly, and each result reads ``df`` again.
    """
    key_counts_df = materialize_sized(df.groupBy(key).agg(count("*").alias("_n_rows")))
    is_hot = col("_n_rows") > max_rows_per_key
    n_rows, n_hot_rows = key_counts_df.agg(
        F.sum("_n_rows"), F.sum(when(is_hot, col("_n_rows")))
    ).first()
    if not n_hot_rows:
        return CountedRows(df, n_rows or 0), CountedRows(df.limit(0), 0)
    hot_keys_df = materialize_sized(key_counts_df.where(is_hot).select(key))
    return (
        CountedRows(lookup_join(df, hot_keys_df, [key], "anti"), n_rows - n_hot_rows),
        CountedRows(lookup_join(df, hot_keys_df, [key], "semi"), n_hot_rows),
    )
