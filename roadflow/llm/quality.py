"""Apply document quality rules and block hosts with high failure rates."""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    size,
    var_pop,
    when,
)

from roadflow.llm import corpus
from roadflow.operators.execution import materialize, materialize_sized
from roadflow.operators.joins import lookup_join

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Each rule is a SQL predicate over the measures that is true when a document fails it.
RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "4 * n_symbols > n_words",
    "shouting": "2 * n_capitals > word_chars",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}
REPEAT_WIDTH = 8

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Bounds on the prior's effective sample size, in documents.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1000.0


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Run :func:`check_rules` and add ``host_failure_rate``, ``host_blocked`` and ``kept``.

    A document is kept if it passes every rule and :func:`evaluate_hosts` does not block its host.
    Texts are read once and never shuffled. Failure counts are partially aggregated before the
    shuffle, and host results are joined back with a skew-aware join that splits large hosts.

    Every input row, including duplicates, produces one output row and counts towards its host. Rows
    with a null host are evaluated on the rules alone. Other columns are ignored. A null or empty
    text fails ``too_short``. Texts are never truncated, and empty input returns no rows.
    """
    rule_results = materialize(check_rules(docs, host_col, rules))
    host_results = evaluate_hosts(rule_results, list(rules), max_failure_rate).select(
        "host", col("failure_rate").alias("host_failure_rate"), "blocked"
    )
    is_blocked = coalesce("blocked", lit(False))
    return (
        lookup_join(rule_results, host_results, ["host"])
        .withColumns(
            {
                "host_blocked": is_blocked,
                "kept": (size("failed_rules") == 0) & ~is_blocked,
            }
        )
        .drop("blocked")
    )


def check_rules(
    docs: DataFrame, host_col: str = "source", rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return ``doc_id``, ``host``, the full text's :data:`MEASURES` and ``failed_rules`` per row.

    Words are split on ASCII whitespace, and blank lines are not counted. A word is repeated if it
    is part of an 8-gram that occurs more than once. All measures are 0 for a null or empty text.
    """

    @arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure_texts(texts: pa.Array) -> pa.Array:
        measures = [
            _compute_measures(text.as_py()) for text in texts.cast(pa.large_binary())
        ]
        return pa.array(measures, pa.struct(dict.fromkeys(MEASURES, pa.int64())))

    failures = array(
        *(when(expr(predicate), name) for name, predicate in rules.items())
    )
    return (
        docs.select(
            corpus.doc_id(),
            col(host_col).alias("host"),
            measure_texts(corpus.text()).alias("of"),
        )
        .select("doc_id", "host", "of.*")
        .withColumn("failed_rules", array_compact(failures).cast("array<string>"))
    )


def evaluate_hosts(
    rule_results: DataFrame, rule_names: list[str], max_failure_rate: float
) -> DataFrame:
    """Return ``n_docs``, ``failure_rate``, ``rule_rates`` and ``blocked`` for each ``host``.

    ``failure_rate`` is the fraction of documents that fail any rule, and ``rule_rates`` holds the
    fraction for each rule. Each rate is shrunk towards its mean across hosts by a beta prior fitted
    to all hosts, so a single bad page does not block a small host. A host whose rate is exactly
    ``max_failure_rate`` is not blocked.
    """
    predicates = [
        size("failed_rules") > 0,
        *(array_contains("failed_rules", r) for r in rule_names),
    ]
    host_counts = materialize_sized(
        rule_results.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            array(*map(count_if, predicates)).alias("n_failed"),
        )
    )
    n_docs = col("n_docs")
    n_failed = [col("n_failed")[i] for i in range(len(predicates))]
    mean_inverse_size, *moments = host_counts.agg(
        avg(1 / n_docs),
        *(array(avg(n / n_docs), var_pop(n / n_docs)) for n in n_failed),
    ).first()
    priors = [
        fit_beta_prior(mean, variance, mean_inverse_size) for mean, variance in moments
    ]
    overall_rate, *rule_rates = (
        (n + a) / (n_docs + a + b) for n, (a, b) in zip(n_failed, priors)
    )
    return host_counts.select(
        "host",
        "n_docs",
        overall_rate.alias("failure_rate"),
        map_from_arrays(lit(rule_names), array(*rule_rates)).alias("rule_rates"),
        (overall_rate > max_failure_rate).alias("blocked"),
    )


def fit_beta_prior(
    mean: float | None, variance: float | None, mean_inverse_size: float | None
) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments.

    Observed rates include sampling noise, which is larger for smaller hosts. It is estimated from
    ``mean_inverse_size``, the mean of ``1 / n_docs``, and removed from ``variance`` first. The
    prior's effective sample size is clamped to 1-1000 documents, even if all hosts have equal rates.
    """
    mean, strength = mean or 0.0, _MAX_STRENGTH
    if 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, _MIN_STRENGTH), _MAX_STRENGTH)
    return mean * strength, (1 - mean) * strength


def _compute_measures(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WIDTH))))
    counts = Counter(ngrams)
    total = prev_end = 0
    if len(counts) < len(ngrams):
        for end, ngram in enumerate(ngrams, REPEAT_WIDTH):
            if counts[ngram] > 1:
                total += min(REPEAT_WIDTH, end - prev_end)
                prev_end = end
    return total
