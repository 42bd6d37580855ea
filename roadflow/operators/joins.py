"""Joins that tolerate skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

SALT_BUCKETS = 256
_MIN_TASKS = 8

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a broadcast hash table, excluding the key string.
_ROW_OVERHEAD_BYTES = 64
# Bloom filter size in 64-bit words. A million keys give a false positive rate of about 1 in 60.
_BLOOM_FILTER_WORDS = 2**18


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df`` using null-safe equality.

    Adaptive execution splits a hot key over many tasks, but only if both sides of the join come
    straight from a shuffle. A plain join against per-key totals does not qualify, because it
    reuses the partitioning of their aggregation. Null-safe keys hash differently, so both sides
    are always reshuffled, unless Spark finds ``lookup_df`` small enough to broadcast.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``lookup_df`` and definite non-matches.

    Only the first part needs shuffling for a :func:`lookup_join`. The broadcast Bloom filter has a
    bounded size, so a larger ``lookup_df`` only adds false positives. Matching is null-safe.
    """
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom_filter, might_match, "semi"), df.join(
        bloom_filter, might_match, "anti"
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Run an inner :func:`lookup_join`, salting each key across up to :data:`SALT_BUCKETS` tasks.

    Adaptive execution detects skew from a join's input size, so it misses joins whose output is
    much larger. It would even coalesce the small salted partitions, so both sides get a fixed
    partition count, which holds whichever side is broadcast. Rows of ``lookup_df`` are replicated
    only for the salts their key uses, so replicas never outnumber results. ``df`` is read twice.
    """
    salted_key = struct(*keys, pmod(xxhash64(row_id), lit(SALT_BUCKETS)).alias("_salt"))
    salted = df.withColumn("_lane", salted_key)
    replicated = lookup_join(
        salted.select(*keys, "_lane").distinct(), lookup_df, keys, "inner"
    ).drop(*keys)
    n_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_TASKS
    )
    left, right = (
        side.repartition(n_partitions, "_lane") for side in (salted, replicated)
    )
    return left.join(right, "_lane").drop("_lane")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, avoiding a window that would put a group in one task.

    ``df`` is read twice; materialise it first if it is expensive to compute.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys, "inner")


def estimate_broadcast_bytes(string_columns: Sequence[str]) -> Column:
    """Estimate the broadcast size of one row's ``string_columns``, in bytes."""
    return octet_length(concat_ws("", *string_columns)) + _ROW_OVERHEAD_BYTES


def fits_broadcast(
    df: DataFrame, string_columns: Sequence[str], max_bytes: int
) -> bool:
    """Scan ``df`` to check whether its ``string_columns`` fit in a broadcast of ``max_bytes``."""
    (total_bytes,) = df.agg(F.sum(estimate_broadcast_bytes(string_columns))).first()
    return (total_bytes or 0) <= max_bytes


def make_broadcast_prefilter(
    ids: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters rows to ``ids`` with a broadcast semi join, if possible.

    The size of ``ids`` is measured eagerly. If it exceeds ``max_bytes``, the transform is a no-op,
    so the caller must still join on the ids later, once hot keys have been aggregated.
    """
    if not fits_broadcast(ids, [key], max_bytes):
        return lambda df: df
    return lambda df: df.join(broadcast(ids.select(key)), key, "semi")
