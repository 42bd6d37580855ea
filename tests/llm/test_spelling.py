"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product
from os.path import commonprefix

import pyarrow as pa
import pytest

from roadflow.llm import spelling
from roadflow.llm.spelling import group_variants, find_near_pairs, word_occurrences
from tests.comparing import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import documents, make_edge_case_documents


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter != longer
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_corrections(counts: dict[str, int], ratio: int = 5) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections, rows = {}, []
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best and counts[best] >= ratio * counts[word] else None
        )
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        rows.append(
            (
                word,
                correction,
                root,
                counts[word],
                len(neighbors[word]),
                counts.get(correction),
            )
        )
    return rows


def make_word_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = samples.table(spark, counts.items(), word=pa.string(), times=pa.int32())
    words_df = counts_df.selectExpr("explode(array_repeat(word, times)) AS word")
    return samples.with_conflicting_columns(words_df)


@pytest.mark.parametrize("max_bucket", [1, 10_000])
def test_variants_match_brute_force_regardless_of_bucket_size(spark, max_bucket):
    rng = random.Random(1)
    words = ["".join(rng.choices("aaabé🙂", k=rng.randint(1, 9))) for _ in range(900)]
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32]) for word in words}
    result = group_variants(
        make_word_occurrences_df(spark, counts), 1, 1, ratio=2, max_bucket=max_bucket
    )
    assert_rows_equal(result, brute_force_corrections(counts, ratio=2))


def test_applies_thresholds_breaks_ties_and_resolves_chains(spark):
    chain = {"a" * (6 + step): 5 ** (step + 1) for step in range(7)}
    counts = {
        "recive": 5,
        "receve": 24,
        "receive": 25,
        "reçive": 25,
        "recieve": 9,
        **chain,
    }
    ignored = {"recve": 900, "recives": 4, None: 9}
    result = group_variants(make_word_occurrences_df(spark, counts | ignored))
    assert_rows_equal(result, brute_force_corrections(counts))
    assert_rows_equal(
        result.where("word IN ('recive', 'aaaaaa')"),
        [
            ("recive", "receive", "receive", 5, 4, 25),
            ("aaaaaa", "aaaaaaa", "a" * 12, 5, 1, 25),
        ],
    )


def test_compares_long_words_without_truncation(spark):
    long_word = "".join(samples.make_unique_words(20_000, seed=1))
    variants = [
        long_word[1:],
        long_word + "é",
        long_word[:-9] + "é" + long_word[-8:],
        long_word[:-2] + "éé",
    ]
    counts = {long_word: 25, **dict.fromkeys(variants, 5)}
    assert_rows_equal(
        group_variants(make_word_occurrences_df(spark, counts)),
        brute_force_corrections(counts),
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    words = [
        "samestart" + "".join(suffix)
        for suffix in product(["abc", "def", "ghi"], repeat=3)
    ]
    words += [
        "samestart" + word + "en" for word in samples.make_unique_words(3000, seed=2)
    ]
    counts_df = samples.table(
        spark, [(word, 1) for word in words], word=pa.string(), n=pa.int64()
    )
    monkeypatch.setattr(spelling, "_one_edit_apart", lambda word, other: word != other)
    assert find_near_pairs(counts_df).count() < len(words)


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE, l'Île×2 Ābc INDIA"),
        (None, "a1"),
        (None, "a1"),
        (2, None),
        (3, ""),
    ]
    assert_rows_equal(
        word_occurrences(documents(spark, rows)),
        [
            *((1, word) for word in ("École", "l", "Île×", "bc", "india")),
            (None, "a"),
            (None, "a"),
        ],
    )
    assert_rows_equal(
        word_occurrences(documents(spark, rows), 5), [(1, "École"), (1, "india")]
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    words_df = word_occurrences(documents(spark, rows))
    counts = Counter(row.word for row in words_df.collect() if len(row.word) >= 6)
    assert_rows_equal(
        group_variants(words_df, min_count=1), brute_force_corrections(counts)
    )
