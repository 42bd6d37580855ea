"""Compare each bucket's probe members against all of its members, in tiles of bounded size.

Each member has a ``bucket``, a ``node`` id, its current connected component (``star``), a
``weight``, and a ``seeks`` flag that marks it as a probe. A bucket's members and its probes are each
split into blocks by weight. A tile pairs one block of probes (left) with one block of members
(right).
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from roadflow.llm.minhash import JaccardSimilarity, pairwise_hamming_distances
from roadflow.operators.joins import lookup_join

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"node": pa.int64(), "star": pa.int64(), "partners": pa.list_(pa.int64())}
    )
)
_LINKS_TYPE = pa.list_(pa.struct({"node": pa.int64(), "other": pa.int64()}))


def compute_tile_shapes(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the tile grid size (``n_rows``, ``n_columns``) per ``bucket`` that may yield a new edge."""
    return (
        members.groupBy("bucket")
        .agg(
            ceil(F.sum(when(col("seeks"), col("weight"))) / block_weight).alias(
                "n_rows"
            ),
            ceil(F.sum("weight") / block_weight).alias("n_columns"),
            (F.min("star") < F.max("star")).alias("mixed"),
        )
        .where("mixed AND n_rows > 0")
        .drop("mixed")
    )


def find_links_in_tiles(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_weight: int,
) -> DataFrame:
    """Return edges (``node``, ``other``) between components, as one spanning forest per tile.

    Each tile is first joined with its members' ``signatures``. ``texts`` are then joined only for
    members with similar odd sketches. A pair is compared only in the first band that it shares.
    """

    def collect_by_tile(df: DataFrame, *fields: str) -> DataFrame:
        by_tile = df.groupBy("bucket", "row", "column")
        return by_tile.agg(
            collect_list(struct("node", "star", *fields)).alias("members")
        )

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def find_candidates_udf(buckets: pa.Array, tiles: pa.Array) -> pa.Array:
        keyed_tiles = zip(buckets.to_pylist(), tiles)
        return pa.array(
            [_find_candidates(similarity, key, t.values) for key, t in keyed_tiles],
            _CANDIDATES_TYPE,
        )

    @arrow_udf(from_arrow_type(_LINKS_TYPE))
    def find_links_udf(tiles: pa.Array) -> pa.Array:
        return pa.array(
            [_build_spanning_forest(similarity, tile.values) for tile in tiles],
            _LINKS_TYPE,
        )

    with_shapes = lookup_join(
        members, compute_tile_shapes(members, block_weight), ["bucket"], "inner"
    )
    tiled_members = with_shapes.join(signatures, "node").select("*", inline(_places()))
    candidates = collect_by_tile(
        tiled_members, "left", "seeks", "sketch", "bands"
    ).select(
        "bucket", "row", "column", inline(find_candidates_udf("bucket", "members"))
    )
    with_texts = collect_by_tile(candidates.join(texts, "node"), "partners", "text")
    return with_texts.select(inline(find_links_udf("members")))


def _places() -> Column:
    """Return a member's tile assignments as an array of (``row``, ``column``, ``left``) structs."""

    def assign_tiles(
        n_blocks_col: str, n_other_blocks_col: str, is_left: bool
    ) -> Column:
        block = pmod(xxhash64("node"), col(n_blocks_col))
        return transform(
            sequence(lit(0), col(n_other_blocks_col) - 1),
            lambda other_block: struct(
                (block if is_left else other_block).alias("row"),
                (other_block if is_left else block).alias("column"),
                lit(is_left).alias("left"),
            ),
        )

    right = assign_tiles("n_columns", "n_rows", False)
    left = assign_tiles("n_rows", "n_columns", True)
    return when(col("seeks"), concat(right, left)).otherwise(right)


def _find_candidates(
    similarity: JaccardSimilarity, bucket: int, members: pa.StructArray
) -> list[tuple]:
    """Return (node, component, candidate neighbours) for tile members in pairs with similar sketches."""
    node, component, is_left, is_probe = (
        np.asarray(members.field(name)) for name in ("node", "star", "left", "seeks")
    )
    sketches, bands = (
        np.asarray(members.field(name).flatten()).reshape(len(members), -1)
        for name in ("sketch", "bands")
    )
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    is_candidate = (
        pairwise_hamming_distances(sketches[left], sketches[right])
        <= similarity.max_sketch_distance
    )
    is_candidate &= component[left, None] != component[right]
    # A pair of probes appears in both directions, so keep only one ordering.
    is_candidate &= ~is_probe[right] | (component[left, None] < component[right])
    if not is_candidate.any():
        return []
    # If the bucket does not come from a band, argmax is 0 and there are no earlier bands to check.
    for earlier_band in bands.T[: np.argmax(bands[0] == bucket)]:
        is_candidate &= earlier_band[left, None] != earlier_band[right]
    candidates = {
        node[idx]: (node[idx], component[idx], [])
        for idx in right[is_candidate.any(axis=0)]
    }
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates[node[left[row]]] = (
            node[left[row]],
            component[left[row]],
            node[right[is_candidate[row]]],
        )
    return list(candidates.values())


def _build_spanning_forest(
    similarity: JaccardSimilarity, members: pa.StructArray
) -> list[tuple[int, int]]:
    """Verify candidate pairs and merge them with union-find, skipping pairs already connected."""
    by_node = {member["node"]: member for member in members.to_pylist()}
    get_shingles = cache(lambda node: similarity.shingles(by_node[node]["text"]))
    parents = {}

    def find_root(component: int) -> int:
        while component in parents:
            parent = parents[component]
            parents[component], component = parents.get(parent, parent), parent
        return component

    for node, member in by_node.items():
        for candidate in member["partners"]:
            root_a = find_root(member["star"])
            root_b = find_root(by_node[candidate]["star"])
            if root_a != root_b and similarity.links(
                get_shingles(node), get_shingles(candidate)
            ):
                parents[max(root_a, root_b)] = min(root_a, root_b)
    return list(parents.items())
