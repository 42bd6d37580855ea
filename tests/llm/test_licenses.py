"""Tests for license scanning: handwritten notices, brute force, and reference SQL for base phrases."""

import math
import random
import re

import pytest

from roadflow.llm import queries, queries_sql
from roadflow.llm.license_templates import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from roadflow.llm.licenses import SLACK, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import documents, make_edge_case_documents, make_text


def found(spark, texts: list[str], *templates) -> list[list[tuple]]:
    scanned = scan_licenses(documents(spark, enumerate(texts)), *templates).orderBy(
        "doc_id"
    )
    return [
        [(match.label, match.start) for match in row.matches]
        for row in scanned.collect()
    ]


def test_every_template_matches_at_expected_offset(spark):
    templates = PHRASE_TEMPLATES + NOTICE_TEMPLATES
    texts = [
        f"{make_text(9, seed=1)}\n{template.text}\n{make_text(9, seed=2)}"
        for template in templates
    ]
    for template, matches in zip(templates, found(spark, texts), strict=True):
        assert (template.label, 9) in matches
        assert {label for label, _ in matches} == {template.label}


def test_fuzzy_notice_match_requires_key_phrases(spark):
    notice = (
        "PERMISSION is hereby granted, free of charge, to anyone at all obtaining a copy of this "
        "library and associated documentation files, to deal in it without restriction"
    )
    texts = [
        notice,
        notice.replace("free of charge", "against a charge"),
        "permission is hereby granted free of charge without restriction",
    ]
    labels = [{label for label, _ in matches} for matches in found(spark, texts)]
    assert labels == [{"mit"}, set(), set()]


def test_finds_all_phrase_occurrences(spark):
    texts = [
        "cc by nc/CC-BY-NC cc cc by nc",
        "by nc, cc by, cc byé nc, acc by nc",
        make_text(80_000, seed=1) + " Under the MIT license",
    ]
    assert found(spark, texts) == [
        [("cc-by-nc", pos) for pos in (0, 3, 7)],
        [],
        [("mit", 80_000)],
    ]
    assert found(spark, ["no no no"], [LicenseTemplate("x", "no no")]) == [
        [("x", 0), ("x", 1)]
    ]


def brute_force_license_matches(texts: list[str]) -> list[tuple]:
    """Try every template at every word offset and return (doc_id, template index, start, score) matches."""

    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    def find_offsets(phrase: list[str], words: list[str]) -> list[int]:
        return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]

    tokenized_docs = list(map(tokenize, texts))
    matches = []
    for template_index, template in enumerate(PHRASE_TEMPLATES + NOTICE_TEMPLATES):
        template_words, slack = tokenize(template.text), SLACK * bool(
            template.key_phrases
        )
        doc_freqs = {
            word: sum(word in words for words in tokenized_docs)
            for word in template_words
        }
        idf = {
            word: 1 + math.log((1 + len(texts)) / (1 + n))
            for word, n in doc_freqs.items()
        }
        phrases = list(map(tokenize, template.key_phrases or [template.text]))
        anchor_phrase = max(
            phrases, key=lambda phrase: sum(sorted(map(idf.get, phrase))[:-4:-1])
        )
        for doc_id, words in enumerate(tokenized_docs):
            for offset in find_offsets(anchor_phrase, words):
                start = offset - find_offsets(anchor_phrase, template_words)[0]
                window = words[
                    max(start - slack, 0) : start + len(template_words) + slack
                ]
                score = sum(idf[word] for word in idf if word in window) / sum(
                    idf.values()
                )
                if score >= 0.7 and all(
                    find_offsets(phrase, window) for phrase in phrases
                ):
                    matches.append(
                        (doc_id, template_index, max(start, 0), round(score, 6))
                    )
    return matches


def test_scan_of_corrupted_notices_matches_brute_force(spark):
    rng, texts = random.Random(1), []
    for seed in range(150):
        words = " ".join(
            template.text
            for template in rng.choices(PHRASE_TEMPLATES + NOTICE_TEMPLATES, k=2)
        ).split()
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(4)] = ["other"] * rng.randrange(5)
        texts.append(" ".join([make_text(seed % 9, seed), *words]))
    scanned = scan_licenses(documents(spark, enumerate(texts)))
    expected = brute_force_license_matches(texts)
    assert sum(score < 1 for *_, score in expected) > 20 and len(expected) < 300
    assert_rows_equal(
        scanned.selectExpr("doc_id", "inline(matches)").drop("label"), expected
    )


def test_edge_case_documents_have_no_matches(spark):
    scanned = scan_licenses(documents(spark, make_edge_case_documents())).select(
        "doc_id", "matches"
    )
    assert_rows_equal(
        scanned, [(doc_id, []) for doc_id, _ in make_edge_case_documents()]
    )
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql_without_python_udf_or_shuffle(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    result = queries.license_findings(spark, data_dir)
    samples.assert_columns_match_sql(
        result, queries_sql.LICENSE_FINDINGS_COLUMNS, data_dir
    )
    samples.assert_no_python_udf_or_shuffle(result)
