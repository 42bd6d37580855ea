"""Integer k-means with distance lookup tables.

Quantised components have low cardinality, so the vectors are materialised once as
dictionary-encoded blocks: the distinct *levels* of each dimension and a small code per component.
Each iteration builds a per-block lookup table of squared differences by dimension, level and
centroid; a distance is the sum of one entry per dimension. Table size is bounded by block size,
regardless of the values in the corpus.

All arithmetic is exact, so results do not depend on partitioning.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    forall,
    inline,
    lit,
    map_from_entries,
    sha2,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadflow.llm import corpus
from roadflow.llm.arrays import Ragged, lengths_to_offsets
from roadflow.operators.execution import materialize, materialize_sized

_INT64_LIMIT = 2**63
# Maximum entries in a block's vector-to-centroid distance matrix. Also keeps codes within 16 bits.
_DISTANCES_PER_BLOCK = 2**16

_BLOCK_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int64()),
        "levels": pa.list_(pa.list_(pa.int64())),
        "codes": pa.binary(),
    }
)
_PARTIAL_SUM_SCHEMA = pa.schema(
    {
        "cluster": pa.int32(),
        "dimension": pa.int32(),
        "total": pa.decimal128(38),
        "n": pa.int64(),
    }
)
_MEMBER_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "cluster": pa.int32(), "distance": pa.int64()}
)


class ClusteringResult(NamedTuple):
    """The result of :func:`cluster_embeddings`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has
    one row per centroid: ``cluster``, ``centroid``, ``size``, and the distances summed over the
    cluster (``cluster_inertia``) and over all vectors (``inertia``).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    n_clusters: int = 16,
    n_iterations: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on ``vec_id`` and ``embedding``, quantising components to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and updates each non-empty cluster's centroid to the floor of its mean. A final
    assignment follows. Vectors are never shuffled: each task emits one partial sum per centroid
    and dimension.

    A vector is dropped if it is null, its length differs from ``dimensions``, or it has a null or
    non-finite component. Every other row produces one member, including duplicates. During
    initialisation, duplicate ids are ordered by vector and null ids sort last. Fewer vectors than
    ``n_clusters`` produce fewer centroids, and no vectors produce no rows. Other columns are
    ignored. Components are clamped to the int64 range; a distance or inertia beyond it is null.
    """
    if n_clusters < 1 or dimensions < 1:
        raise ValueError("there must be at least one cluster and one dimension")
    vectors = _quantise_embeddings(embeddings, dimensions, scale)
    centroids = np.array(_init_centroids(vectors, n_clusters, seed), np.int64)
    encode = partial(_encode_blocks, max(_DISTANCES_PER_BLOCK // n_clusters, 1))
    blocks = materialize(vectors.mapInArrow(encode, from_arrow_schema(_BLOCK_SCHEMA)))
    for _ in range(n_iterations if len(centroids) else 0):
        centroids = _update_centroids(blocks, centroids)
    members = materialize_sized(
        blocks.mapInArrow(
            partial(_assign_clusters, centroids), from_arrow_schema(_MEMBER_SCHEMA)
        )
    )
    return ClusteringResult(members, _summarize_clusters(members, centroids))


class Block(NamedTuple):
    """Dictionary-encoded vectors: in dimension ``d``, ``codes`` index row ``d`` of ``levels``."""

    levels: Ragged
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Block":
        levels, codes = zip(
            *(np.unique(column, return_inverse=True) for column in vectors.T)
        )
        lengths = np.array([len(dimension_levels) for dimension_levels in levels])
        code_dtype = np.min_scalar_type(lengths.max() - 1)
        return cls(
            Ragged(np.concatenate(levels), lengths_to_offsets(lengths)),
            np.array(codes, code_dtype),
        )

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Compute the squared distance from each vector to each centroid."""
        levels = self._exact_levels(centroids)
        differences = levels.values[:, None] - np.repeat(
            centroids.T, levels.lengths, axis=0
        )
        lookup_tables = Ragged(differences * differences, levels.offsets)
        distances = np.zeros((self.codes.shape[1], len(centroids)), levels.values.dtype)
        for table, codes in zip(lookup_tables.rows(), self.codes):
            distances += table.take(codes, axis=0)
        return distances

    def sums(self, centroids: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Sum the vectors assigned to each centroid, using per-cluster counts of each level."""
        sums = []
        for levels, codes in zip(self._exact_levels(centroids).rows(), self.codes):
            bins = assignments * len(levels) + codes
            counts = np.bincount(bins, minlength=len(centroids) * len(levels))
            sums.append(counts.reshape(-1, len(levels)) @ levels)
        return np.column_stack(sums)

    def _exact_levels(self, centroids: np.ndarray) -> Ragged:
        """Return the levels, as arbitrary-precision integers if a distance could overflow int64."""
        values = np.concatenate([self.levels.values, centroids.ravel(), [0]])
        if (int(values.max()) - int(values.min())) ** 2 * len(
            self.codes
        ) < _INT64_LIMIT:
            return self.levels
        return self.levels._replace(values=self.levels.values.astype(object))


def _quantise_embeddings(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    """Return the ``vec_id`` and quantised integer ``vector`` of each valid row."""
    components = col("embedding").cast("array<double>")
    # NaN sorts above infinity, and a null component makes the whole condition null.
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.where((size(components) == dimensions) & is_finite).select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def _init_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> list[list[int]]:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sorted_vectors = vectors.withColumn("lot", sort_key).orderBy(
        asc_nulls_last("lot"), "vector"
    )
    return [row.vector for row in sorted_vectors.take(n_clusters)]


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    sums = blocks.mapInArrow(
        partial(_compute_partial_sums, centroids),
        from_arrow_schema(_PARTIAL_SUM_SCHEMA),
    )
    totals = sums.groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("n"))
    new_centroids = centroids.copy()
    for cluster, dimension, total, n in totals.collect():
        new_centroids[cluster, dimension] = int(total) // n
    return new_centroids


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Build the ``clusters`` DataFrame of a :class:`ClusteringResult`."""

    def sum_or_null(name: str) -> Column:
        decimal_sum = coalesce(F.sum(col(name).cast("decimal(28)")), lit(0))
        return when(count(name) == count("*"), decimal_sum.try_cast("long"))

    def build_summary(centroid: Column, cluster: Column) -> Column:
        zero = lit(0).cast("long")
        totals = coalesce(try_element_at("totals", cluster), array(zero, zero))
        return struct(
            cluster.alias("cluster"),
            centroid.alias("centroid"),
            totals[0].alias("size"),
            totals[1].alias("cluster_inertia"),
        )

    totals_map = map_from_entries(collect_list(struct("cluster", array("size", "own"))))
    centroids_literal = corpus.nested_literal(centroids.tolist(), "array<array<long>>")
    return (
        members.groupBy("cluster")
        .agg(count("*").alias("size"), sum_or_null("distance").alias("own"))
        .agg(totals_map.alias("totals"), sum_or_null("own").alias("inertia"))
        .select(inline(transform(centroids_literal, build_summary)), "inertia")
    )


def _encode_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            rows = batch.slice(start, block_rows)
            levels, codes = Block.of(
                np.asarray(rows["vector"].flatten()).reshape(len(rows), -1)
            )
            ids, levels = (
                pa.ListArray.from_arrays([0, len(column)], column)
                for column in (rows["vec_id"], levels.to_lists())
            )
            yield pa.record_batch(
                [ids, levels, [codes.tobytes()]], schema=_BLOCK_SCHEMA
            )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Block]]:
    for batch in batches:
        for ids, levels, packed in zip(*batch.columns):
            ids = ids.values
            levels = levels.values
            packed = packed.as_buffer()
            codes = np.frombuffer(packed, f"u{len(packed) // (len(ids) * len(levels))}")
            offsets = lengths_to_offsets(np.asarray(levels.value_lengths()))
            levels = Ragged(np.asarray(levels.flatten()), offsets)
            yield ids, Block(levels, codes.reshape(-1, len(ids)))


def _compute_partial_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals, sizes = np.zeros(centroids.shape, object), np.zeros(
        len(centroids), np.int64
    )
    for _, block in _decode_blocks(batches):
        assignments = block.distances(centroids).argmin(axis=1)
        totals += block.sums(centroids, assignments).astype(object)
        sizes += np.bincount(assignments, minlength=len(centroids))
    cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
    decimal_sums = [Decimal(total) for total in totals[cluster, dimension]]
    yield pa.record_batch(
        [cluster, dimension, decimal_sums, sizes[cluster]], schema=_PARTIAL_SUM_SCHEMA
    )


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, block in _decode_blocks(batches):
        distances = block.distances(centroids)
        min_distances = distances.min(axis=1)
        overflows = min_distances > _INT64_LIMIT - 1
        distance = pa.array(
            np.where(overflows, 0, min_distances).astype(np.int64), mask=overflows
        )
        yield pa.record_batch(
            [ids, distances.argmin(axis=1), distance], schema=_MEMBER_SCHEMA
        )
