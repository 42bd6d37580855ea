"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow.llm import queries
from roadflow.llm.minhash import (
    SKETCH_BITS,
    SKETCH_SAMPLES,
    JaccardSimilarity,
    pairwise_hamming_distances,
)
from roadflow.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from roadflow.llm.prefix_filter import split_skewed_buckets
from tests.comparing import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import (
    documents,
    make_unique_words,
    make_edge_case_documents,
    make_text,
    seniority,
)


def brute_force_near_dedup(rows, width: int) -> list[tuple]:
    """Return (doc_id, shingle count, component ID, kept flag) for each row."""
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[i : i + width] for i in range(max(len(words) - width + 1, 1))} - {()}
        )
    groups = [{i} for i in range(len(rows))]
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    roots = [min((rows[i][0] for i in group), key=seniority) for group in groups]
    return [
        (n, len(shingles), root, n == root)
        for (n, _), shingles, root in zip(rows, shingle_sets, roots)
    ]


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    edits = dict(
        zip(random.Random(seed).sample(range(len(words)), n_edits), range(n_edits))
    )
    return [
        f"edit{seed}x{edits[i]}" if i in edits else word for i, word in enumerate(words)
    ]


def make_near_duplicate_clusters() -> list[tuple[int, str]]:
    """Build a chain of small edits and two levels of copies near the similarity threshold, with shuffled IDs."""
    texts = [make_unique_words(100, seed=1)]
    for step in range(30):
        texts.append(apply_random_edits(texts[-1], 4, seed=step))
    original = make_unique_words(100, seed=2)
    for n in range(60):
        variant = apply_random_edits(original, 1 + n % 9, seed=100 + n)
        texts += [variant, apply_random_edits(variant, 5, seed=200 + n)]
    ids = random.Random(3).sample(range(1000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize("width, tile_shingles", [(2, 2**17), (2, 1024), (5, 2**17)])
def test_groups_match_brute_force(spark, width, tile_shingles):
    long_doc = make_unique_words(60_000, seed=9)
    rows = [
        *make_near_duplicate_clusters(),
        *make_edge_case_documents(),
        (2001, " ".join(long_doc)),
        (2002, " ".join(long_doc[900:])),
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), JaccardSimilarity(width), tile_shingles
    )
    assert_rows_equal(groups.drop("text_hash"), brute_force_near_dedup(rows, width))


def test_splitting_skewed_bucket_preserves_all_similar_pairs(spark):
    boilerplate = make_unique_words(100, seed=7)
    similarity = JaccardSimilarity(2)
    texts = [
        " ".join(boilerplate + make_unique_words(14 + n % 40, seed=50 + n))
        for n in range(300)
    ]
    texts += [
        " ".join(boilerplate),
        texts[39] + " more",
        *(text for _, text in make_near_duplicate_clusters()),
    ]
    nodes = samples.table(spark, enumerate(texts), node=pa.int64(), text=pa.binary())
    skewed_bucket = nodes.selectExpr(
        "0L bucket", "node", "node star", "1L weight", "true seeks"
    )
    probe_nodes = defaultdict(set)
    members = defaultdict(set)
    for member in split_skewed_buckets(
        skewed_bucket, nodes, similarity, block_weight=3
    ).collect():
        members[member.bucket].add(member.node)
        probe_nodes[member.bucket] |= {member.node} if member.seeks else set()

    candidate_pairs = {
        frozenset(pair)
        for key in members
        for pair in product(probe_nodes[key], members[key])
    }
    shingle_sets = [similarity.shingles(text.encode()) for text in texts]
    for left, right in combinations(range(len(texts)), 2):
        assert {left, right} in candidate_pairs or not similarity.links(
            shingle_sets[left], shingle_sets[right]
        )
    assert 0 < len(members[0]) < 150 and not members[0] & set(range(300))
    assert len(candidate_pairs) < math.comb(len(texts), 2) / 10


def test_pairs_match_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(200):
        words = make_unique_words(101, seed=pair)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 81 - pair % 2])),
        ]
    groups = find_near_duplicate_groups(documents(spark, rows), JaccardSimilarity(2))
    assert_rows_equal(
        groups.where("NOT kept").select("doc_id"), [(n,) for n in range(1, 400, 4)]
    )


def distances(similarity: JaccardSimilarity, texts: list[list[str]]) -> np.ndarray:
    sketches = np.array(similarity.sketches(pa.array(map(" ".join, texts))).to_pylist())
    return pairwise_hamming_distances(sketches, sketches)


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities(shared):
    similarity, estimates = JaccardSimilarity(1), []
    for seed in range(30):
        words = make_unique_words(1000, seed)
        hamming_distance = int(distances(similarity, [words, words[:shared]])[0, 1])
        assert hamming_distance <= similarity.max_sketch_distance
        estimated_flips = (
            -SKETCH_BITS / 2 * math.log(1 - 2 * hamming_distance / SKETCH_BITS)
        )
        estimates.append(1 - estimated_flips / (2 * SKETCH_SAMPLES))
    assert np.mean(estimates) == pytest.approx(shared / 1000, abs=0.005)
    assert np.std(estimates) < 0.035 * math.sqrt(1 - shared / 1000)


def make_templated_pages(n: int) -> list[list[str]]:
    """Build 800-word texts where every fifth word has two variants. Pairwise similarity is about 0.67."""
    rng = random.Random(4)
    template = make_unique_words(800, seed=4)
    return [
        [word + rng.choice("xy") * (i % 5 == 2) for i, word in enumerate(template)]
        for _ in range(n)
    ]


def test_sketch_filter_prunes_most_templated_page_pairs():
    similarity = JaccardSimilarity(2)
    pair_distances = distances(similarity, make_templated_pages(300))[
        np.triu_indices(300, 1)
    ]
    assert np.mean(pair_distances <= similarity.max_sketch_distance) < 0.01


def test_finds_all_near_duplicates_among_templated_pages(spark):
    pages = make_templated_pages(150)
    pages += [
        apply_random_edits(page, 35 + n, seed=n) for n, page in enumerate(pages[:20])
    ]
    rows = list(enumerate(map(" ".join, pages)))
    groups = find_near_duplicate_groups(documents(spark, rows), JaccardSimilarity(2))
    assert_rows_equal(groups.drop("text_hash"), brute_force_near_dedup(rows, 2))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_text(100, seed=1)
    other_text = make_text(100, seed=2)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (9, text + " more"),
        (None, text.upper()),
        (9, other_text),
    ]
    empty_text_rows = [(7, None), (8, None), (None, "")]
    docs = documents(spark, rows + empty_text_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (9, other_text), *empty_text_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, generated_dir):
    corpus = pq.read_table(f"{generated_dir}/documents.parquet").to_pydict()
    expected = brute_force_near_dedup(list(zip(corpus["doc_id"], corpus["text"])), 2)
    assert_rows_equal(queries.near_duplicates(spark, generated_dir), expected)
