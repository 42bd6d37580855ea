"""Tests for embedding clustering against a pure-Python k-means implementation."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import queries, queries_sql
from roadflow.llm.centroids import Block, cluster_embeddings
from tests.comparing import assert_rows_equal
from tests.llm import samples

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 2,
    [1.0] * 4,
    *([1.0, 2.0, x] for x in (None, math.nan, math.inf)),
]


def embeddings(spark, rows):
    df = samples.table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return samples.with_conflicting_columns(df)


def brute_force_clusters(
    rows, n_clusters: int, rounds: int
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected assignments and cluster summaries. All input vectors must be valid."""

    def find_nearest_centroid(vector):
        squared_distances = (
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (distance, cluster) for cluster, distance in enumerate(squared_distances)
        )[::-1]

    def sampling_key(row):
        return (
            "z"
            if row[0] is None
            else hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
        ), row[1]

    def null_on_overflow(value):
        return value if value < 2**63 else None

    def quantise(vector):
        return [min(max(math.floor(64 * x), -(2**63)), 2**63 - 1) for x in vector]

    rows = [(vec_id, quantise(vector)) for vec_id, vector in rows]
    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:n_clusters]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in rows:
            groups[find_nearest_centroid(vector)[0]].append(vector)
        centroids = [
            [sum(column) // len(group) for column in zip(*group)] or centroid
            for group, centroid in zip(groups, centroids)
        ]
    assignments = [(vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows]
    distances = [
        [d for _, cluster, d in assignments if cluster == n]
        for n in range(len(centroids))
    ]
    inertia = null_on_overflow(sum(map(sum, distances)))
    return (
        [
            (vec_id, cluster, null_on_overflow(distance))
            for vec_id, cluster, distance in assignments
        ],
        [
            (n, centroids[n], len(ds), null_on_overflow(sum(ds)), inertia)
            for n, ds in enumerate(distances)
        ],
    )


def assert_matches_brute_force(spark, rows, n_clusters: int, rounds: int = 3) -> None:
    df = embeddings(spark, [*rows, *enumerate(INVALID_VECTORS)])
    results = cluster_embeddings(df, n_clusters, rounds, dimensions=3)
    for actual, expected in zip(
        results, brute_force_clusters(rows, n_clusters, rounds), strict=True
    ):
        assert_rows_equal(actual, expected)


@pytest.mark.parametrize("spread, batch_rows", [(0.03, 10_000), (50, 10_000), (1, 37)])
def test_clusters_match_brute_force(spark, with_conf, spread, batch_rows):
    with_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(1)
    rows = [
        (n, [rng.uniform(-spread, spread) for _ in range(3)]) for n in range(-9, 900)
    ]
    rows += [*rows[:20], *((n, [0.0, 0.0, 0.0]) for n in (None, None, *range(300)))]
    assert_matches_brute_force(spark, rows, n_clusters=9)


def test_ties_resolve_to_first_centroid_and_empty_clusters_are_retained(spark):
    assert_matches_brute_force(
        spark, [(None, [-0.01] * 3), (1, [0.5] * 3), (2, [0.5] * 3)], n_clusters=16
    )


@pytest.mark.parametrize("rounds", [0, 3])
def test_large_magnitude_vectors_are_assigned_exactly(spark, rounds):
    rows = [(n, [n / 7, 1.0, -n / 3]) for n in range(40)]
    rows += [(n, [1e17, -1e17, n]) for n in (50, 51)] + [(52, [3e38, -3e38, 0.0])]
    assert_matches_brute_force(spark, rows, n_clusters=3, rounds=rounds)


def test_input_without_valid_vectors_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], n_clusters=4)
    assert [df.collect() for df in cluster_embeddings(embeddings(spark, []))] == [
        [],
        [],
    ]


def test_block_encodes_only_observed_values():
    block = Block.of(np.array([[5, -(10**6)], [5, 10**6], [7, 10**6]]))
    assert [row.tolist() for row in block.levels.rows()] == [[5, 7], [-(10**6), 10**6]]
    assert block.codes.dtype == np.uint8
    assert block.distances(np.array([[6, 10**6]])).tolist() == [
        [4 * 10**12 + 1],
        [1],
        [1],
    ]


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = queries.embedding_clusters(spark, data_dir)
    samples.assert_columns_match_sql(result, queries_sql.EMBEDDING_CLUSTERS, data_dir)
