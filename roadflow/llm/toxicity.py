"""Score toxicity with a weighted lexicon, and learn such a lexicon from labelled documents."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, desc, exp, translate

from roadflow.llm import corpus
from roadflow.llm.lexicon import (
    ENGLISH_LEXICON,
    Lexicon,
    build_automaton,
    find_terms,
    normalize_words,
)
from roadflow.llm.words import text_slices
from roadflow.operators.execution import materialize
from roadflow.operators.joins import split_by_bloom_filter

THRESHOLD = 0.7
# The matched weight per word at which the score reaches the threshold.
THRESHOLD_DENSITY = 0.006
# Smoothing added to every word count, so that one mild term does not flag a very short text.
PRIOR_WORDS = 60

_STEM_LENGTHS = range(4, 9)
# Priors: about one term in a thousand is abusive, and a document containing an abusive term is
# almost always toxic.
_ABUSIVE_ODDS, _ABUSIVE_PRECISION = 1e-3, 0.98
_MIN_PRECISION, _MIN_WEIGHT = 0.8, 0.05
# A toxic example is covered once its matched weight reaches this multiple of the threshold density.
_MARGIN = 1.5
# A term must be needed to cover at least this fraction of the toxic examples that contain it.
_MIN_NEEDED_FRACTION = 0.02
_COUNT_BATCH_BYTES = 2**22

_TOXICITY_TYPE = pa.struct(
    {"score": pa.float64(), "n_words": pa.int64(), "terms": pa.list_(pa.string())}
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a ``toxicity`` struct: a ``score`` from 0 to 1, ``n_words`` and the sorted matched ``terms``.

    Each text is normalized and matched in a single pass, and the score increases with the matched
    weight per word. Only the text column is read, and no shuffle is required.

    All rows are preserved, including duplicates. Null or empty text scores 0. Other columns pass
    through, but an existing ``toxicity`` column is overwritten. Texts are never truncated, and empty
    input returns no rows.
    """
    return docs.withColumn("toxicity", _toxicity_column(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score_toxicity` score is below ``threshold``, unchanged."""
    return docs.where(_toxicity_column(lexicon)["score"] < threshold)


def _toxicity_column(lexicon: Lexicon) -> Column:
    @arrow_udf("score double, n_words long, terms array<string>")
    def score_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(lexicon)
        for texts in batches:
            results = []
            for text in texts:
                words = normalize_words(text.as_py())
                matches = find_terms(automaton, words)
                density = sum(weight for weight, _ in matches) / (
                    len(words) + PRIOR_WORDS
                )
                score = 1 - (1 - THRESHOLD) ** (density / THRESHOLD_DENSITY)
                results.append(
                    (score, len(words), sorted({term for _, term in matches}))
                )
            yield pa.array(results, _TOXICITY_TYPE)

    return score_texts_udf(corpus.valid_utf8_text())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = ENGLISH_LEXICON,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend ``seed`` with the words and stems that predict the label ``toxic`` = 1.

    All labelled documents are used. A term's weight is the probability that it is abusive rather
    than independent of the label, times its precision (the fraction of its documents that are
    toxic). A term is added only if higher-ranked terms do not already cover its toxic examples,
    which excludes the harmless words of a toxic text that has many near-duplicates.

    Terms are evaluated in rank order, in batches of ``max_terms``, until no remaining term could
    help cover a toxic example. ``max_terms`` therefore bounds memory without affecting the result.

    Label rows containing a null are ignored, and a document or text with conflicting labels is
    treated as toxic. Texts are deduplicated. Returns ``seed`` unless both classes have examples.
    """
    examples = materialize(_get_labelled_examples(docs, labels))
    toxic_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return seed

    n_toxic = F.sum("n_toxic")
    n_clean = F.sum("n_clean")
    log_odds = (
        math.log(_ABUSIVE_ODDS)
        + n_toxic * math.log(_ABUSIVE_PRECISION / toxic_rate)
        + n_clean * math.log((1 - _ABUSIVE_PRECISION) / (1 - toxic_rate))
    )
    candidates = materialize(
        examples.mapInArrow(_count_terms, "term string, n_toxic long, n_clean long")
        .groupBy("term")
        .agg(
            log_odds.alias("log_odds"),
            (n_toxic / (n_toxic + n_clean)).alias("precision"),
            n_toxic.alias("n_toxic"),
        )
        .withColumn("weight", col("precision") / (1 + exp(-col("log_odds"))))
        .where((col("precision") >= _MIN_PRECISION) & (col("weight") >= _MIN_WEIGHT))
    )
    selected_terms = _select_terms(candidates, examples.where("toxic"), seed, max_terms)
    return seed._replace(weights={**seed.weights, **dict(selected_terms)})


def _select_terms(
    candidates: DataFrame, toxic_examples: DataFrame, seed: Lexicon, max_terms: int
) -> Iterator[tuple[str, float]]:
    """Yield (term, weight) for each candidate needed to cover enough of ``toxic_examples``."""
    # Seed terms rank first, so the batch size is increased to fit them in the first batch.
    sort_keys = col("term").isin(list(seed.weights)).desc(), desc("log_odds"), "term"
    ranked = seed
    batch_size = max_terms + len(seed.weights)
    while rows := (
        top_candidates := candidates.orderBy(*sort_keys).limit(batch_size)
    ).collect():
        weights = {
            row.term: max(row.weight, seed.weights.get(row.term, 0.0)) for row in rows
        }
        count_needed = partial(
            _count_needed_terms, ranked._replace(weights={**ranked.weights, **weights})
        )
        partial_counts = toxic_examples.mapInArrow(count_needed, "term string, n long")
        n_needed = Counter(dict(partial_counts.groupBy("term").sum("n").collect()))
        for row in rows:
            if n_needed[row.term] >= _MIN_NEEDED_FRACTION * row.n_toxic:
                yield row.term, weights[row.term]
        if len(rows) < batch_size:
            return

        # Lower-ranked terms can only be needed for examples that are still uncovered.
        used_weights = {
            term: weight for term, weight in weights.items() if n_needed[term]
        }
        ranked = ranked._replace(weights={**ranked.weights, **used_weights})
        toxic_examples = materialize(
            toxic_examples.mapInArrow(
                partial(_filter_uncovered_examples, ranked), toxic_examples.schema
            )
        )
        terms = toxic_examples.mapInArrow(
            _count_terms, "term string, n_toxic long, n_clean long"
        )
        # Normalize the join key, because the digit 1 also matches i and l.
        join_key = translate("term", "1l", "ii")
        candidates = materialize(
            candidates.join(
                broadcast(top_candidates.select("term")), "term", "left_anti"
            ).join(
                terms.select(join_key.alias("open")),
                join_key == col("open"),
                "left_semi",
            )
        )


def _get_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for each distinct labelled text."""
    doc_labels = corpus.broadcast_if_small(
        labels.select(corpus.doc_id(), (col("toxic").cast("int") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    # If the labels are too large to broadcast, the Bloom filter prunes unlabelled texts before the shuffle.
    candidate_docs, _ = split_by_bloom_filter(
        docs.select(corpus.doc_id(), corpus.valid_utf8_text()), doc_labels, ["doc_id"]
    )
    return (
        candidate_docs.join(doc_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean examples that contain each word and stem."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], _COUNT_BATCH_BYTES):
            toxic_counts, clean_counts = Counter(), Counter()
            for example in batch[row_slice].to_pylist():
                words = set(normalize_words(example["text"]))
                stems = {
                    word[:n] + "*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
                (toxic_counts if example["toxic"] else clean_counts).update(
                    words | stems
                )
            terms = list(toxic_counts.keys() | clean_counts.keys())
            yield pa.record_batch(
                {
                    "term": pa.array(terms, pa.string()),
                    "n_toxic": pa.array(
                        [toxic_counts.get(term, 0) for term in terms], pa.int64()
                    ),
                    "n_clean": pa.array(
                        [clean_counts.get(term, 0) for term in terms], pa.int64()
                    ),
                }
            )


def _count_needed_terms(
    ranked: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts that each term is needed to cover, applying terms greedily in lexicon order."""
    score_coverage = _make_coverage_scorer(ranked)
    n_needed = Counter()
    for batch in batches:
        for text in batch["text"]:
            used_terms, _ = score_coverage(text.as_py())
            n_needed.update(used_terms)
    if n_needed:
        yield pa.record_batch({"term": list(n_needed), "n": list(n_needed.values())})


def _filter_uncovered_examples(
    ranked: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the examples whose matched weight is below the coverage target."""
    score_coverage = _make_coverage_scorer(ranked)
    for batch in batches:
        is_uncovered = [score_coverage(text.as_py())[1] > 0 for text in batch["text"]]
        yield batch.filter(pa.array(is_uncovered, pa.bool_()))


def _make_coverage_scorer(ranked: Lexicon) -> Callable[[str], tuple[set[str], float]]:
    """Build a function that returns the terms used to cover a text and the weight still required."""
    priorities = {term: -rank for rank, term in enumerate(ranked.weights)}
    automaton = build_automaton(ranked._replace(weights=priorities))

    def score_coverage(text: str) -> tuple[set[str], float]:
        words = normalize_words(text)
        remaining_weight = _MARGIN * THRESHOLD_DENSITY * (len(words) + PRIOR_WORDS)
        used_terms = set()
        for _, term in sorted(find_terms(automaton, words), reverse=True):
            if remaining_weight > 0:
                used_terms.add(term)
                remaining_weight -= ranked.weights[term]
        return used_terms, remaining_weight

    return score_coverage
