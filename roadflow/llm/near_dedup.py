"""Group near-duplicate documents using MinHash LSH, odd sketches and exact verification.

Documents with identical shingle sets collapse into one *node*. Nodes that share a band key fall in
the same *bucket*. Instead of enumerating all pairs in a bucket, matching runs in two stages:

1. Compare each node with the centre node of each of its buckets. This links almost all members of
   a near-duplicate group, regardless of its size.
2. Compare nodes still unconnected to a bucket's centre with the whole bucket, using
   :mod:`roadflow.llm.tiles`. Skewed buckets are first split by :mod:`roadflow.llm.prefix_filter`.

Both stages prefilter candidate pairs by odd sketch distance, then verify them on the full texts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    zip_with,
)

from roadflow.llm import corpus
from roadflow.llm.corpus import ROW_KEY
from roadflow.llm.minhash import SIGNATURE_SCHEMA, JaccardSimilarity
from roadflow.llm.prefix_filter import split_skewed_buckets
from roadflow.llm.tiles import find_links_in_tiles
from roadflow.operators.execution import materialize_sized
from roadflow.operators.graph import connected_components
from roadflow.operators.joins import lookup_join

# Minimum weight of a node, which bounds the number of nodes per tile.
_MIN_WEIGHT = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = 2**17,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and the
    document with that id is kept. Every link is verified on the full shingle sets. The false
    negative rate is about one in a million for pairs exactly at the threshold, and far lower for
    more similar pairs. ``tile_shingles`` sets the tile size and does not affect the result.

    A text that is null or has no words is never linked. There is one output row per input row, and
    rows with the same id are each evaluated on their own text. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Other columns are ignored. Texts
    are never truncated, and empty input returns no rows.
    """
    return _build_duplicate_groups(docs, similarity, tile_shingles).drop("leads")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = 2**17,
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicate_groups` group, even if ids repeat."""
    duplicate_keys = materialize_sized(
        _build_duplicate_groups(docs, similarity, tile_shingles)
        .groupBy(*ROW_KEY, "leads")
        .count()
        .where("count > 1 OR NOT leads")
    )
    deduplicated_leaders = corpus.select_one_row_per_key(
        docs, duplicate_keys.where("leads")
    )
    return corpus.drop_rows_by_key(docs, duplicate_keys).union(deduplicated_leaders)


def _build_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity, tile_shingles: int
) -> DataFrame:
    """Assign rows to groups, setting ``leads`` where id and text match the group's leader."""
    signature_udf = arrow_udf(
        lambda texts: similarity.signatures(texts), SIGNATURE_SCHEMA
    )
    doc_signatures = materialize_sized(
        docs.select(
            corpus.doc_id(),
            corpus.text_hash(),
            signature_udf(corpus.text()).alias("signature"),
        ).select(*ROW_KEY, "signature.*")
    )
    canonical_doc = F.min(struct(corpus.seniority(), *ROW_KEY, "n_shingles", "bands"))
    nodes = materialize_sized(
        doc_signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(canonical_doc.alias("earliest"))
        .select(monotonically_increasing_id().alias("node"), "digest", "earliest.*")
    )

    members, candidates = _build_lsh_buckets(nodes)
    texts = _get_candidate_texts(docs, candidates, similarity)
    centre_links = materialize_sized(
        _link_to_centres(members, candidates, texts, similarity)
    )
    # Label each node's star cluster with its highest-reach linked centre, or the node itself if none.
    best_centre = F.max(struct("other_reach", "other"))["other"].alias("star")
    star_labels = corpus.broadcast_if_small(
        centre_links.groupBy("node").agg(best_centre)
    )
    remaining_members = _get_non_centre_members(members, candidates, star_labels)
    remaining_members = split_skewed_buckets(
        remaining_members, texts, similarity, tile_shingles
    )
    node_signatures = nodes.select("node", "bands").join(
        texts.select("node", "sketch"), "node"
    )
    tile_links = find_links_in_tiles(
        remaining_members, node_signatures, texts, similarity, tile_shingles
    )
    star_links = _relabel(
        _relabel(centre_links, "node", star_labels), "other", star_labels
    )
    components = connected_components(
        star_links.select("node", "other").union(tile_links)
    )

    labelled_nodes = _relabel(_relabel(nodes, "node", star_labels), "node", components)
    leaders = labelled_nodes.groupBy("node").agg(
        F.min(struct("seniority", *ROW_KEY)).alias("leader")
    )
    leaders_by_digest = lookup_join(
        labelled_nodes.select("digest", "node"), leaders, ["node"], "inner"
    )
    leader = coalesce("leader", struct(corpus.seniority(), *ROW_KEY))
    is_kept = col("doc_id").eqNullSafe(leader["doc_id"])
    return lookup_join(doc_signatures, leaders_by_digest, ["digest"]).select(
        *ROW_KEY,
        "n_shingles",
        leader["doc_id"].alias("component_id"),
        is_kept.alias("kept"),
        (is_kept & (col("text_hash") == leader["text_hash"])).alias("leads"),
    )


def _build_lsh_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of buckets with multiple nodes, and the distinct candidate nodes in them.

    Each member row has ``node``, ``bucket`` and the bucket's ``size`` and ``centre``. The centre is
    the node with the highest ``reach``, its total number of collisions across all bands. Among
    edited copies of a text, this is the original.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    bucket_sizes = (
        node_buckets.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    members = materialize_sized(
        lookup_join(node_buckets, bucket_sizes, ["bucket"], "inner")
    )
    collision_counts = members.groupBy("node").agg(
        F.sum(col("size") - 1).alias("reach")
    )
    candidates = corpus.broadcast_if_small(
        nodes.select("node", *ROW_KEY, "n_shingles").join(collision_counts, "node")
    )
    centre = F.max(struct("reach", "node"))["node"]
    centres = (
        members.join(candidates, "node").groupBy("bucket").agg(centre.alias("centre"))
    )
    return (
        materialize_sized(lookup_join(members, centres, ["bucket"], "inner")),
        candidates,
    )


def _get_candidate_texts(
    docs: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``node``, ``text`` and odd ``sketch`` of each candidate."""
    sketch_udf = arrow_udf(lambda texts: similarity.sketches(texts), "array<long>")
    texts = docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text())
    return materialize_sized(
        lookup_join(texts, candidates, ROW_KEY, "inner")
        .select("node", col("text").cast("binary"))
        .dropDuplicates(["node"])
        .withColumn("sketch", sketch_udf("text"))
    )


def _link_to_centres(
    members: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Link each ``node`` to every similar centre of its buckets, including that centre's reach."""

    def join_both_sides(pairs: DataFrame, attrs: DataFrame) -> DataFrame:
        other_attrs = attrs.toDF(
            "other", *(f"other_{name}" for name in attrs.columns[1:])
        )
        return lookup_join(
            lookup_join(pairs, attrs, ["node"], "inner"),
            other_attrs,
            ["other"],
            "inner",
        )

    @arrow_udf("boolean")
    def is_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        shingle_sets = (
            (similarity.shingles(text.as_py()) for text in side)
            for side in (texts, other_texts)
        )
        return pa.array(list(map(similarity.links, *shingle_sets)), pa.bool_())

    pairs = (
        members.select("node", col("centre").alias("other"))
        .where("node != other")
        .distinct()
    )
    xor_bit_counts = zip_with(
        "sketch", "other_sketch", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    distance = aggregate(xor_bit_counts, lit(0), lambda acc, n_bits: acc + n_bits)
    sketch_pairs = join_both_sides(
        pairs, texts.join(candidates, "node").select("node", "reach", "sketch")
    )
    return (
        join_both_sides(
            sketch_pairs.where(distance <= similarity.max_sketch_distance),
            texts.drop("sketch"),
        )
        .where(is_similar("text", "other_text"))
        .select("node", "other", "other_reach")
    )


def _get_non_centre_members(
    members: DataFrame, candidates: DataFrame, star_labels: DataFrame
) -> DataFrame:
    """Return non-centre members, setting ``seeks`` on those not yet connected to their centre.

    Centres are excluded because they have already been compared with their whole bucket.
    """
    non_centres = members.where("size > 2 AND node != centre").join(candidates, "node")
    non_centres = non_centres.withColumns(
        {"star": col("node"), "centre_star": col("centre")}
    )
    return _relabel(
        _relabel(non_centres, "star", star_labels), "centre_star", star_labels
    ).select(
        "bucket",
        "node",
        "star",
        greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight"),
        expr("star NOT IN (centre, centre_star)").alias("seeks"),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its group label, if it has one."""
    joined = lookup_join(df, labels.toDF(column, "group"), [column])
    return joined.withColumn(column, coalesce("group", column)).drop("group")
