"""Detect licence notices in pure Spark SQL, using a positional index of their rarest words."""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_intersect,
    col,
    concat_ws,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roadflow.llm import corpus
from roadflow.llm.license_templates import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)

# Matches runs of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum number of words a notice may extend past either end of its template.
SLACK = 6

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, place: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, length: int, slack: int, n_postings: int, key_phrases: array<string>,
    terms: array<struct<word: string, weight: double>>
>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASE_TEMPLATES + NOTICE_TEMPLATES,
    rare_words: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence template ``matches`` for each document.

    The first pass computes the IDF of the template words over all documents. The ``rare_words``
    highest-IDF words of each template's most selective key phrase go into a positional index. In
    the second pass, each indexed word in a document votes for the start positions of its templates.
    A position matches if all of the template's postings agree on it, all key phrases are present,
    and the IDF-weighted fraction of template words found is at least ``min_score``. Key phrases are
    mandatory, so the index causes no false negatives. Only the word counts are shuffled.

    Each match holds the ``template`` index, ``label``, zero-based ``start`` word offset and
    ``score``. There is one output row per input row, including duplicates. A null or empty text has
    no words and no matches. IDF ties are broken by word order in the template. Other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if not template_words or not all(template_words):
        raise ValueError("there must be templates, and each must have words")
    words = regexp_extract_all(corpus.lower_ascii(corpus.text()), lit(WORD_PATTERN), 0)
    tokenized_docs = docs.select(corpus.doc_id(), words.alias("words"))
    idf = _compute_idf(
        tokenized_docs, sorted({word for tokens in template_words for word in tokens})
    )

    postings, metadata = defaultdict(list), []
    for template_index, template in enumerate(templates):
        indexed_words = _select_rarest_words(template, idf, rare_words)
        metadata.append(_build_template_metadata(template, idf, len(indexed_words)))
        for position, word in indexed_words:
            postings[word].append({"template": template_index, "place": position})
    metadata_col = corpus.nested_literal(metadata, _TEMPLATES_SCHEMA)

    matches = _verify_matches(
        _unanimous_starts(col("votes"), metadata_col), metadata_col
    )
    return tokenized_docs.withColumn("votes", _candidate_votes(postings)).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        F.filter(matches, lambda match: match["score"] >= min_score).alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokenized_docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count all documents."""
    doc_terms = array_intersect(
        "words", corpus.nested_literal(vocabulary, "array<string>")
    )
    by_word = tokenized_docs.select(
        explode(array_append(doc_terms, "")).alias("word")
    ).groupBy("word")
    doc_counts = defaultdict(int, by_word.count().collect())
    return {
        word: 1 + math.log((1 + doc_counts[""]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


def _tokenize_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in template.key_phrases or [template.text]]


def _select_rarest_words(
    template: LicenseTemplate, idf: Mapping[str, float], n: int
) -> list[tuple[int, str]]:
    """Return ``(position, word)`` for the ``n`` rarest words of the most selective key phrase."""
    words, candidates = _tokenize(template.text), []
    for phrase in _tokenize_key_phrases(template):
        starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not (phrase and starts):
            raise ValueError(
                f"a key phrase of {template.label} is not part of its text"
            )
        candidates.append(
            sorted(enumerate(phrase, starts[0]), key=lambda entry: -idf[entry[1]])[:n]
        )
    return max(
        candidates, key=lambda candidate: sum(idf[word] for _, word in candidate)
    )


def _build_template_metadata(
    template: LicenseTemplate, idf: Mapping[str, float], n_postings: int
) -> dict:
    """Build the metadata used to verify matches. Words and phrases are padded with spaces."""
    words = _tokenize(template.text)
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "length": len(words),
        "slack": SLACK if template.key_phrases else 0,
        "n_postings": n_postings,
        "key_phrases": [
            f" {' '.join(phrase)} " for phrase in _tokenize_key_phrases(template)
        ],
        "terms": [
            {"word": f" {word} ", "weight": idf[word] / total_idf}
            for word in distinct_words
        ],
    }


def _candidate_votes(postings: Mapping[str, list[dict]]) -> Column:
    """Return sorted ``(template, start)`` votes, one per posting of each word in ``words``."""
    index = corpus.nested_literal(postings, _POSTINGS_SCHEMA)

    def get_word_votes(word: Column, position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = position - posting["place"]
            return struct(posting["template"].alias("template"), start.alias("start"))

        # Check isin first: it is a hash lookup, whereas a map lookup scans the keys linearly.
        return when(word.isin(list(postings)), transform(index[word], build_vote))

    return sort_array(flatten(array_compact(transform("words", get_word_votes))))


def _unanimous_starts(votes: Column, templates: Column) -> Column:
    """Deduplicate sorted votes, keeping only those that all of a template's postings agree on."""

    def is_first_unanimous_vote(vote: Column, i: Column) -> Column:
        last_required_vote = get(
            votes, i + templates[vote["template"]]["n_postings"] - 1
        )
        return vote.eqNullSafe(last_required_vote) & ~vote.eqNullSafe(get(votes, i - 1))

    return F.filter(votes, is_first_unanimous_vote)


def _verify_matches(candidates: Column, templates: Column) -> Column:
    """Return scored matches for the candidates whose passage contains every key phrase."""

    def with_passage(candidate: Column) -> Column:
        template = templates[candidate["template"]]
        start = greatest(candidate["start"] - template["slack"], lit(0))
        end = candidate["start"] + template["length"] + template["slack"]
        passage = concat_ws(
            " ", lit(""), F.slice("words", start + 1, end - start), lit("")
        )
        return candidate.withField("passage", passage)

    def has_key_phrases(candidate: Column) -> Column:
        phrases = templates[candidate["template"]]["key_phrases"]
        return forall(phrases, lambda phrase: candidate["passage"].contains(phrase))

    def score_match(candidate: Column) -> Column:
        def add_term_weight(acc: Column, term: Column) -> Column:
            return (
                acc
                + candidate["passage"].contains(term["word"]).cast("int")
                * term["weight"]
            )

        template = templates[candidate["template"]]
        return struct(
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            greatest(candidate["start"], lit(0)).cast("long").alias("start"),
            F.round(aggregate(template["terms"], lit(0.0), add_term_weight), 6).alias(
                "score"
            ),
        )

    return transform(
        F.filter(transform(candidates, with_passage), has_key_phrases), score_match
    )
