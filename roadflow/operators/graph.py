"""Connected components and neighbour counts, where nodes that share a hub are adjacent.

The input is distinct ``(node, hub)`` memberships. The node pairs of a hot hub are never
enumerated, since their number is quadratic in the hub's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    greatest,
    least,
    lit,
    sha2,
    substring,
    when,
)

from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from roadflow.operators.ordering import with_position

MAX_PAIRWISE_HUB_SIZE = 32


def connected_groups(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` to ``group``, the lowest node in its connected component.

    The lowest node itself is omitted. Each hub starts as a star around its lowest node.
    """
    star_edges = with_group_totals(memberships, ["hub"], F.min("node").alias("other"))
    return connected_components(star_edges)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Like :func:`connected_groups`, but for an edge list with columns ``node`` and ``other``.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): the edge count never grows, and the number of iterations for a chain is
    logarithmic in its length.
    """
    edges = input_edges.select(greatest("node", "other"), least("node", "other")).toDF(
        "high", "low"
    )
    edges = materialize_sized(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_sized(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("group"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other lower neighbours, to its lowest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        with_group_totals(edges, ["high"], F.min("low").alias("lowest"))
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a lower neighbour has no other edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    not_converged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def neighbour_counts(
    memberships: DataFrame, max_paired_hub: int = MAX_PAIRWISE_HUB_SIZE
) -> DataFrame:
    """Return the exact number of distinct neighbours per ``node``, omitting isolated nodes.

    Neighbours through hubs of at most ``max_paired_hub`` nodes are enumerated as pairs. Those
    through larger hubs are counted with bitmaps, once per equivalence class of nodes with the
    same hot hubs.
    """
    with_sizes = with_group_totals(memberships, ["hub"], count("*").alias("size"))
    shared_hubs = materialize_sized(with_sizes.where("size > 1"))
    small_hubs = shared_hubs.where(col("size") <= max_paired_hub)
    hot_hubs = shared_hubs.where(col("size") > max_paired_hub)

    pairs = (
        small_hubs.join(small_hubs.select("hub", col("node").alias("other")), "hub")
        .where("node != other")
        .select("node", "other")
        .distinct()
    )
    if hot_hubs.isEmpty():
        return pairs.groupBy("node").agg(count("*").alias("n_neighbours"))

    classes = materialize_sized(
        hot_hubs.groupBy("node").agg(_set_digest("hub").alias("class"))
    )
    members = _index_hub_members(hot_hubs, classes)
    class_hubs = materialize_sized(members.select("class", "hub").distinct())
    hot_counts = lookup_join(
        classes, _count_class_neighbours(members, class_hubs), ["class"], "inner"
    )
    return (
        _drop_hot_hub_pairs(pairs, classes, class_hubs)
        .select("node", lit(1).alias("n"))
        .unionByName(hot_counts.select("node", "n"))
        .groupBy("node")
        .agg(F.sum("n").alias("n_neighbours"))
    )


def _set_digest(column: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 120-bit hash."""
    digest = sha2(col(column).cast("string"), 256)
    halves = [
        conv(substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)
    ]
    return concat_ws("-", *map(bit_xor, halves))


def _index_hub_members(hot_hubs: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate hubs with the same nodes, then add each node's ``class`` and dense ``position``."""
    node_sets = hot_hubs.groupBy("hub").agg(_set_digest("node").alias("nodes"))
    unique_hubs = (
        node_sets.groupBy("nodes").agg(F.min("hub").alias("hub")).select("hub")
    )
    numbered = with_position(classes, ["class", "node"])
    return materialize_sized(
        lookup_join(
            lookup_join(hot_hubs, unique_hubs, ["hub"], "semi"), numbered, ["node"]
        )
    )


def _count_class_neighbours(members: DataFrame, class_hubs: DataFrame) -> DataFrame:
    """Return ``n`` per ``class``: the distinct nodes on its hubs, minus one for the node itself."""
    bitmaps = members.groupBy(
        "hub", bitmap_bucket_number("position").alias("bucket")
    ).agg(bitmap_construct_agg(bitmap_bit_position("position")).alias("nodes"))
    return (
        salted_lookup_join(class_hubs, bitmaps, ["hub"], "class")
        .groupBy("class", "bucket")
        .agg(bitmap_count(bitmap_or_agg("nodes")).alias("n"))
        .groupBy("class")
        .agg((F.sum("n") - 1).alias("n"))
    )


def _drop_hot_hub_pairs(
    pairs: DataFrame, classes: DataFrame, class_hubs: DataFrame
) -> DataFrame:
    """Drop the pairs of ``node`` and ``other`` that share a hot hub."""
    class_keys = ["class", "other_class"]
    pairs = lookup_join(pairs, classes, ["node"])
    pairs = lookup_join(pairs, classes.toDF("other", "other_class"), ["other"])
    candidate_hubs = salted_lookup_join(
        pairs.select(class_keys).dropna().distinct(),
        class_hubs,
        ["class"],
        class_keys[1],
    )
    common_hubs = lookup_join(
        candidate_hubs,
        class_hubs.toDF("other_class", "hub"),
        ["other_class", "hub"],
        "semi",
    )
    return lookup_join(
        pairs, common_hubs.select(class_keys).distinct(), class_keys, "anti"
    )
