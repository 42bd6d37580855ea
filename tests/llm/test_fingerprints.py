"""Tests for fingerprints against a pure-Python reference and the underlying paragraph multisets."""

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, lit
from xxhash import xxh64_intdigest

from roadflow.llm import fingerprints
from roadflow.llm.fingerprints import (
    LANES,
    apply_changes,
    aggregate_fingerprints,
    fingerprint,
    fingerprint_documents,
    fingerprint_edits,
    estimate_similarity,
)
from tests.comparing import assert_rows_equal, rows_of
from tests.llm import samples
from tests.llm.samples import documents, make_edge_case_documents, make_text

SPARK_HASH_SEED = 42
PARAGRAPHS = [make_text(1 + n % 9, seed=n) for n in range(6)] + ["é🙂", " ", ""]


def brute_force_fingerprint(text: str | None) -> list[int]:
    lanes = [0] * LANES
    for paragraph, count in Counter(filter(None, (text or "").split("\n"))).items():
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(LANES):
            seed = xxh64_intdigest(lane.to_bytes(4, "little"), SPARK_HASH_SEED)
            coefficient = ((xxh64_intdigest(digest, seed) >> 52 ^ 2048) - 2048) | 1
            lanes[lane] += count * coefficient * (math.isqrt(len(paragraph)) | 1)
    return [lane % 2**32 for lane in lanes]


def make_random_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["\n".join(rng.choices(PARAGRAPHS, k=rng.randrange(6))) for _ in range(n)]


def pairs(spark, rows):
    df = samples.table(spark, rows, text=pa.string(), edited_text=pa.string())
    return samples.with_conflicting_columns(df)


def test_fingerprints_match_brute_force_and_preserve_other_columns(spark):
    long_text = "\n".join(
        [make_text(60_000, seed=1), *map(str, range(3000)), *["again"] * 5000]
    )
    rows = [
        *make_edge_case_documents(),
        (1, long_text),
        *enumerate(make_random_texts(30, seed=1)),
    ]
    docs = documents(spark, rows).withColumn("fingerprint", lit("old"))
    result = fingerprint_documents(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "fingerprint"),
        [(n, brute_force_fingerprint(t)) for n, t in rows],
    )
    samples.assert_no_python_udf_or_shuffle(result)


def test_fingerprints_are_equal_iff_paragraph_multisets_are_equal(spark):
    result = fingerprint_documents(
        documents(spark, enumerate(make_random_texts(600, seed=2)))
    )
    distinct_pairs = {
        (tuple(sorted(filter(None, text.split("\n")))), tuple(lanes))
        for text, lanes in rows_of(result.select("text", "fingerprint"))
    }
    multisets, distinct_fingerprints = map(set, zip(*distinct_pairs))
    assert len(distinct_pairs) == len(multisets) == len(distinct_fingerprints) < 400


def test_incremental_update_matches_fingerprint_of_edited_text(spark):
    rows = [*zip(make_random_texts(200, seed=3), make_random_texts(200, seed=4))]
    rows += [
        (None, "a"),
        ("a", None),
        (None, None),
        ("a\nb\nc", "new\na\nb\nc"),
        ("a\na", "a"),
    ]
    result = fingerprint_edits(fingerprint_documents(pairs(spark, rows)))
    assert_rows_equal(
        result.select("text", "edited_text", "edited_fingerprint"),
        [(text, edited, brute_force_fingerprint(edited)) for text, edited in rows],
    )
    samples.assert_no_python_udf_or_shuffle(result)


def test_fingerprint_addition_subtraction_and_hex_round_trip(spark):
    left = fingerprint(col("text"))
    right = fingerprint(col("edited_text"))
    combined = fingerprint(concat_ws("\n", "text", "edited_text"))
    checks_df = pairs(
        spark, zip(make_random_texts(40, seed=5), make_random_texts(40, seed=6))
    ).select(
        fingerprints.add(left, right) == combined,
        fingerprints.subtract_fingerprint(combined, right) == left,
        fingerprints.from_hex(fingerprints.to_hex(combined)) == combined,
        fingerprints.to_hex(combined).rlike(f"^[0-9a-f]{{{8 * LANES}}}$"),
    )
    assert set(rows_of(checks_df)) == {(True,) * 4}


def test_change_log_updates_stored_fingerprints_without_source_text(spark):
    docs = documents(
        spark, [(1, "a\nb"), (1, "a\nb"), (2, "c"), (3, None), (None, "d")]
    )
    change_log = [
        (1, None, "x"),
        (1, "x\ny", "a"),
        (3, "z", None),
        (3, "z", None),
        (None, "", "d"),
    ]
    changes = samples.table(
        spark,
        [*change_log, (9, "a", None)],
        doc_id=pa.int64(),
        inserted=pa.string(),
        deleted=pa.string(),
    )
    stored = fingerprint_documents(docs).drop("text")
    updated = apply_changes(stored, samples.with_conflicting_columns(changes))
    assert updated.columns == stored.columns
    texts = [(1, "b\ny"), (1, "b\ny"), (2, "c"), (3, "z\nz"), (None, "")]
    assert_rows_equal(
        updated.select("doc_id", "fingerprint"),
        [(n, brute_force_fingerprint(t)) for n, t in texts],
    )


def test_aggregate_matches_fingerprint_of_concatenated_text(spark):
    texts = make_random_texts(90, seed=7)
    docs = documents(spark, [(n % 2 or None, text) for n, text in enumerate(texts)])
    assert_rows_equal(
        aggregate_fingerprints(fingerprint_documents(docs), ["doc_id"]),
        [
            (None, brute_force_fingerprint("\n".join(texts[::2]))),
            (1, brute_force_fingerprint("\n".join(texts[1::2]))),
        ],
    )


@pytest.mark.parametrize("n_paragraphs", [10, 200])
@pytest.mark.parametrize("share", [0.0, 0.5, 0.9])
def test_similarity_estimates_text_overlap_at_any_length(spark, n_paragraphs, share):
    rows = []
    n_new = round((1 - share) * n_paragraphs)
    for seed in range(20):
        lines = samples.make_unique_words(n_paragraphs + n_new, seed)
        rows.append(("\n".join(lines[:n_paragraphs]), "\n".join(lines[n_new:])))
    estimate = estimate_similarity(
        fingerprint(col("text")), fingerprint(col("edited_text"))
    )
    mean, minimum, maximum = (
        pairs(spark, rows)
        .select(estimate.alias("e"))
        .agg(avg("e"), F.min("e"), F.max("e"))
        .first()
    )
    assert mean == pytest.approx(share, abs=0.06)
    assert max(share - 0.25, 0) <= minimum and maximum < min(share + 0.25, 1)


def test_empty_texts_are_similar_only_to_each_other(spark):
    df = pairs(spark, [(None, ""), ("a\nb", "b\n\na"), ("", "a")])
    left = fingerprint(col("text"))
    right = fingerprint(col("edited_text"))
    null_fingerprint = lit(None).cast("array<long>")
    assert_rows_equal(
        df.select(
            "text",
            estimate_similarity(left, right),
            estimate_similarity(left, null_fingerprint),
        ),
        [
            (None, 1.0, None),
            ("a\nb", 1.0, None),
            ("", 0.0, None),
        ],
    )


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = fingerprint_edits(fingerprint_documents(pairs(spark, [])))
    assert (
        empty_df.collect() == aggregate_fingerprints(empty_df, ["text"]).collect() == []
    )
