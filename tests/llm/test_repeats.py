"""Tests for word- and byte-level span deduplication against a brute-force window index."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadflow.llm import queries, queries_sql, waves
from roadflow.llm.arrays import from_binary
from roadflow.llm.minimizers import WindowConfig
from roadflow.llm.repeats import IndexBackend, PartitionConfig, remove_duplicate_spans
from roadflow.llm.substring_dedup import remove_repeated_words
from roadflow.llm.suffix_dedup import remove_repeated_bytes, repeated_windows
from tests.comparing import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import documents, make_edge_case_documents, make_text, seniority

SIZINGS = {
    "default": PartitionConfig(),
    "every_tier": PartitionConfig(block_bytes=8_000, max_rare=3, max_common=12),
    "all_crowded": PartitionConfig(block_bytes=20_000, max_rare=0, max_common=0),
    "three_hops": PartitionConfig(
        5_000, max_rare=2, max_common=4, blocks_per_task=4, fan_out=3
    ),
}


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def as_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(as_bytes(text).split())


def brute_force_remove_repeats(rows, split, join, width: int) -> list[tuple]:
    """Return the doc ID, original length, removed spans and retained content for each row."""
    rows, first_doc_by_window = [(doc_id, split(text)) for doc_id, text in rows], {}
    results = []
    for doc_id, symbols in sorted(rows, key=lambda row: seniority(row[0])):
        keep_mask = [True] * len(symbols)
        for start in range(len(symbols) - width + 1):
            if (
                first_doc_by_window.setdefault(symbols[start : start + width], doc_id)
                != doc_id
            ):
                keep_mask[start : start + width] = [False] * width
        runs = groupby(range(len(keep_mask)), keep_mask.__getitem__)
        removed_runs = [list(positions) for is_kept, positions in runs if not is_kept]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        results.append(
            (doc_id, len(symbols), spans, join(compress(symbols, keep_mask)))
        )
    return results


def make_overlapping_documents() -> list[samples.Document]:
    """Build documents from overlapping excerpts of a few sources and a frequent boilerplate line."""
    rng = random.Random(5)
    sources = [make_text(120, seed) for seed in range(4)] + [
        " ".join(rng.choices("ab", k=300))
    ]
    rows = []
    for doc_id in rng.sample(range(500), 120):
        excerpts = [
            source[rng.randrange(400) :][: rng.randrange(200)] for source in sources
        ]
        parts = rng.sample(
            [*excerpts, make_text(12, seed=77), make_text(9, seed=100 + doc_id)], 4
        )
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(parts)))
    return (
        rows + [(600 + n, sources[0]) for n in range(20)] + make_edge_case_documents()
    )


@pytest.mark.parametrize("sizing", SIZINGS)
def test_byte_dedup_matches_brute_force(spark, sizing):
    rows = make_overlapping_documents()
    result = remove_repeated_bytes(
        documents(spark, rows), width=30, sizing=SIZINGS[sizing]
    )
    assert_rows_equal(
        result.select("doc_id", "dedup.*"),
        brute_force_remove_repeats(rows, as_bytes, bytes, 30),
    )


@pytest.mark.parametrize("wave_words", [8_000, None])
@pytest.mark.parametrize("sizing", SIZINGS)
def test_word_dedup_matches_brute_force_with_and_without_broadcast(
    spark, sizing, wave_words
):
    rows = make_overlapping_documents()
    result = remove_repeated_words(
        documents(spark, rows), 7, wave_words, SIZINGS[sizing]
    )
    assert_rows_equal(
        result.select("doc_id", "dedup.*"),
        brute_force_remove_repeats(rows, as_words, b" ".join, 7),
    )


def test_deduplicates_long_texts_without_truncation(spark):
    long_text = make_text(90_000, seed=1)
    rows = [
        (1, long_text),
        (2, f"{long_text[:300_000]} edit {long_text[300_000:]} end"),
        (3, long_text[-450:]),
    ]
    docs = documents(spark, rows)
    word_dedup_df = remove_repeated_words(docs).select("doc_id", "dedup.*")
    assert_rows_equal(
        word_dedup_df, brute_force_remove_repeats(rows, as_words, b" ".join, 50)
    )
    byte_dedup_df = remove_repeated_bytes(docs).select("doc_id", "dedup.*")
    assert_rows_equal(
        byte_dedup_df, brute_force_remove_repeats(rows, as_bytes, bytes, 50)
    )


def test_deduplicates_long_single_symbol_runs(spark):
    rows = [
        *enumerate(
            ["=" * 90_000, f"a{'=' * 70_000}b{'=' * 49}", "x " * 40_000, "x " * 99]
        )
    ]
    docs = documents(spark, rows)
    word_dedup_df = remove_repeated_words(docs).select("doc_id", "dedup.*")
    assert_rows_equal(
        word_dedup_df, brute_force_remove_repeats(rows, as_words, b" ".join, 50)
    )
    byte_dedup_df = remove_repeated_bytes(docs).select("doc_id", "dedup.*")
    assert_rows_equal(
        byte_dedup_df, brute_force_remove_repeats(rows, as_bytes, bytes, 50)
    )


def test_removes_nothing_when_index_reports_no_duplicates(spark):
    def keep_all(texts, _):
        return from_binary(texts).to_binary()

    no_match_index = IndexBackend(
        lambda passages, _: np.zeros(len(passages.values), bool), batch_symbols=1000
    )
    window_config = WindowConfig(from_binary, np.uint8, 30, 15)
    docs = documents(spark, make_overlapping_documents())
    result = remove_duplicate_spans(
        docs, window_config, no_match_index, keep_all, SIZINGS["every_tier"]
    )
    assert result.where("size(dedup.removed) > 0").isEmpty()


def test_passage_shared_by_all_blocks_is_not_reindexed_per_window_and_block(spark):
    def index_and_count(passages, owners):
        indexed_bytes.add(len(passages.values))
        return repeated_windows(passages, owners, 50)

    def drop_masked_bytes(texts, removal_mask):
        return from_binary(texts).filter(~removal_mask.values).to_binary()

    indexed_bytes = spark.sparkContext.accumulator(0)
    rows = [
        (n, f"{make_text(20, seed=n)} {make_text(200, seed=99)}") for n in range(60)
    ]
    window_config = WindowConfig(from_binary, np.uint8, 50, 25)
    partition_config = PartitionConfig(block_bytes=2_000, max_rare=2, max_common=4)
    result = remove_duplicate_spans(
        documents(spark, rows),
        window_config,
        IndexBackend(index_and_count, 2**17),
        drop_masked_bytes,
        partition_config,
    )
    assert_rows_equal(
        result.select("doc_id", "dedup.*"),
        brute_force_remove_repeats(rows, as_bytes, bytes, 50),
    )
    assert 0 < indexed_bytes.value < 4 * sum(len(text) for _, text in rows)


def test_broadcast_automata_detect_duplicates_and_scale_with_repeated_text(
    spark, monkeypatch
):
    def measure_broadcast_sizes(n_texts: int) -> list[int]:
        sizes.clear()
        rows = [(n, make_text(60, seed=n % n_texts)) for n in range(2 * n_texts)]
        result = remove_repeated_words(documents(spark, rows), wave_words=3000)
        non_empty_df = result.where("length(dedup.kept) > 0")
        assert_rows_equal(non_empty_df.select("doc_id"), [(n,) for n in range(n_texts)])
        return list(sizes)

    def build_and_record_size(passages):
        shards = build_automata(passages)
        sizes.append(
            sum(
                len(waves._deserialize_automaton(*serialized).alphabets)
                for _, *serialized in shards
            )
        )
        return shards

    sizes, build_automata = [], waves._automata_of
    monkeypatch.setattr(waves, "_automata_of", build_and_record_size)
    small_corpus_sizes = measure_broadcast_sizes(20)
    large_corpus_sizes = measure_broadcast_sizes(80)
    assert (sum(small_corpus_sizes), sum(large_corpus_sizes)) == (20 * 60, 80 * 60)
    assert len(small_corpus_sizes) == 1 and max(large_corpus_sizes) <= 3000


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    rows = [(5, make_text(40, seed=1))] * 300 + [
        (n, make_text(40, seed=n % 3)) for n in range(20)
    ]
    partition_config = PartitionConfig(block_bytes=16_000, blocks_per_task=1)
    result = remove_repeated_bytes(documents(spark, rows), sizing=partition_config)
    actual = result.selectExpr(
        "doc_id", "dedup.*", "spark_partition_id() AS task"
    ).toArrow()
    assert_rows_equal(
        actual.drop_columns("task"),
        brute_force_remove_repeats(rows, as_bytes, bytes, 50),
    )
    assert max(Counter(actual["task"].to_pylist()).values()) < len(rows) / 4


def test_removes_only_cross_document_duplicates_meeting_min_width(spark):
    rows = [
        (1, "abcde-abcde"),
        (2, "xabcdy"),
        (3, "xabcdey"),
        (4, "vw"),
        (5, "xyz"),
        (6, "vwxyz"),
    ]
    result = remove_repeated_bytes(documents(spark, rows), width=5).select(
        "doc_id", "dedup.kept"
    )
    assert_rows_equal(
        result,
        [(doc_id, b"y" if doc_id == 3 else text.encode()) for doc_id, text in rows],
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The duplicate span starts at the second byte of a letter and ends at the third byte of an emoji.
    docs = documents(spark, [(1, "é-shared-🙂"), (2, "aĩ-shared-🙃z")])
    byte_exact_row = remove_repeated_bytes(docs, width=8).where("doc_id = 2").first()
    char_aligned_row = (
        remove_repeated_bytes(docs, width=8, whole_characters=True)
        .where("doc_id = 2")
        .first()
    )
    assert (byte_exact_row.dedup.kept, char_aligned_row.dedup.kept) == (
        b"a\xc4\x83z",
        b"az",
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_preserves_extra_columns_and_handles_empty_input(spark, remove):
    docs = documents(spark, [(1, "one")]).selectExpr("*", "7 AS dedup")
    (row,) = remove(docs).collect()
    assert [row[name] for name in samples.CONFLICTING_COLUMNS] == ["extra"] * len(
        samples.CONFLICTING_COLUMNS
    )
    assert row.dedup.kept == b"one"
    assert remove(documents(spark, [])).collect() == []


def test_groups_multiple_blocks_per_partition(spark):
    partition_config = PartitionConfig(block_bytes=2_000, blocks_per_task=10)
    docs = documents(spark, [(n, make_text(100, seed=n)) for n in range(110)])
    partition_ids = remove_repeated_bytes(docs, sizing=partition_config).selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids.distinct().count() == 5


def test_texts_are_shuffled_only_once(spark, generated_dir):
    result = queries.repeated_bytes(spark, generated_dir)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_word_query_matches_reference_sql(spark, generated_dir):
    result = queries.repeated_words(spark, generated_dir)
    samples.assert_columns_match_sql(result, queries_sql.REPEATED_WORDS, generated_dir)


def test_byte_query_matches_brute_force(spark, generated_dir):
    columns = pq.read_table(f"{generated_dir}/documents.parquet").to_pydict()
    expected = brute_force_remove_repeats(
        zip(columns["doc_id"], columns["text"]), as_bytes, bytes, 50
    )
    assert_rows_equal(
        queries.repeated_bytes(spark, generated_dir),
        [
            (
                doc_id,
                length,
                length - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, length, spans, retained in expected
        ],
    )
