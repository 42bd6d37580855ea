"""Exact prefix filtering for skewed LSH buckets that hold many dissimilar nodes.

A passage shared by many documents puts them all in one bucket, whose tile count grows
quadratically. With shingles sorted by ascending frequency, two similar sets must share a shingle
that is in the prefix of both and in a shorter prefix of at least one (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). These documents can therefore be rebucketed
by their rare shingles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, count, explode, row_number, size

from roadflow.llm.arrays import Ragged, concat_rows
from roadflow.llm.minhash import JaccardSimilarity, hash_shingles
from roadflow.llm.tiles import compute_tile_shapes
from roadflow.llm.words import text_slices
from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import lookup_join, with_group_totals

# A bucket is skewed if each member would be replicated to more than this many tile rows.
MAX_TILE_ROWS = 4
# Prevents floating-point error from pushing an exact integer bound just below its true value.
_ROUNDING_TOLERANCE = 1e-6


def split_skewed_buckets(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_weight: int,
) -> DataFrame:
    """Rebucket ``members`` (see :mod:`roadflow.llm.tiles`) without losing any similar pair.

    A node moves from its skewed buckets to the buckets of its rare shingles, unless one of those is
    also skewed. If either node of a similar pair moves, the pair shares one of that node's buckets.
    """
    skewed_buckets = materialize_sized(_find_skewed_buckets(members, block_weight))
    if skewed_buckets.isEmpty():
        return members
    skewed_members = lookup_join(members, skewed_buckets, ["bucket"], "semi")
    nodes = (
        skewed_members.select("node", "star", "weight").distinct().join(texts, "node")
    )
    prefix_members = materialize_sized(_build_prefix_buckets(nodes, similarity))
    skewed_prefix_buckets = materialize_sized(
        _find_skewed_buckets(prefix_members, block_weight)
    )
    fallback_nodes = lookup_join(
        prefix_members, skewed_prefix_buckets, ["bucket"], "semi"
    )
    return (
        lookup_join(members, skewed_buckets, ["bucket"], "anti")
        .unionByName(skewed_members.join(fallback_nodes, "node", "semi"))
        .unionByName(
            lookup_join(prefix_members, skewed_prefix_buckets, ["bucket"], "anti")
        )
        .transform(materialize_sized)
    )


def _find_skewed_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    return (
        compute_tile_shapes(members, block_weight)
        .where(col("n_rows") > MAX_TILE_ROWS)
        .select("bucket")
    )


def _build_prefix_buckets(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Bucket nodes by their non-unique prefix shingles. ``seeks`` marks the shorter prefix."""

    @arrow_udf("array<long>")
    def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
        chunks = (texts[text_slice] for text_slice in text_slices(texts))
        values, offsets = concat_rows(
            hash_shingles(chunk, similarity.shingle_words) for chunk in chunks
        )
        return Ragged(values.view("int64"), offsets).to_lists()

    shingles = materialize_sized(
        nodes.withColumn("set", compute_shingle_hashes("text")).select(
            "node",
            "star",
            "weight",
            size("set").alias("n"),
            explode("set").alias("bucket"),
        )
    )
    frequency_window = Window.partitionBy("node").orderBy("n_nodes", "bucket")
    max_mismatches = (1 - similarity.threshold) * col("n") + _ROUNDING_TOLERANCE
    return (
        with_group_totals(shingles, ["bucket"], count("*").alias("n_nodes"))
        .withColumn("place", row_number().over(frequency_window) - 1)
        .where((col("n_nodes") > 1) & (col("place") <= max_mismatches))
        .withColumn(
            "seeks", col("place") <= max_mismatches / (1 + similarity.threshold)
        )
        .drop("n", "n_nodes", "place")
    )
