"""Tests for document quality rules and host-level blocking."""

import random
import re
from statistics import fmean, pvariance

import numpy as np
import pyarrow as pa
import pytest

from roadflow.llm import queries, queries_sql
from roadflow.llm.quality import MEASURES, fit_beta_prior, check_rules, evaluate_quality
from tests.comparing import assert_rows_equal
from tests.llm import samples
from tests.llm.samples import make_edge_case_documents, make_text

GOOD, BAD = make_text(40, seed=1), "too short"


def make_docs_with_hosts(spark, rows):
    df = samples.table(
        spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    return samples.with_conflicting_columns(df)


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d e f g h É#\n \na b c d e f g h É#\nOK <a>\n"
    result = check_rules(make_docs_with_hosts(spark, [(1, text, "h"), (2, None, None)]))
    assert_rows_equal(result.select(*MEASURES), [(20, 25, 4, 2, 3, 1, 18), (0,) * 7])


def test_each_rule_flags_only_its_own_violation(spark):
    failing_texts = {
        "too_short": make_text(19, seed=1),
        "repeated_words": f"{GOOD} {GOOD}",
        "repeated_lines": "menu\n" * 5 + GOOD,
        "symbols": GOOD.replace(" ", " | "),
        "shouting": GOOD.upper(),
        "word_length": " ".join(word * 3 for word in GOOD.split()),
    }
    rows = [(1, text, rule) for rule, text in failing_texts.items()] + [
        (2, make_text(70_000, seed=2), "long")
    ]
    result = check_rules(make_docs_with_hosts(spark, rows)).select(
        "host", "failed_rules"
    )
    assert_rows_equal(
        result, [*((rule, [rule]) for rule in failing_texts), ("long", [])]
    )


def test_smoothed_failure_rate_blocks_large_bad_host_but_not_small_one(spark):
    counts = {f"fine{n}": (18, 2) for n in range(30)} | {
        "farm": (20, 40),
        "small": (1, 2),
    }
    rows = [
        (1, text, host)
        for host, (n_good, n_bad) in counts.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    rows += [(1, text, None) for text in [GOOD] + [BAD] * 50]
    passing_df = evaluate_quality(make_docs_with_hosts(spark, rows)).where(
        "size(failed_rules) = 0"
    )
    verdicts = passing_df.select("host", "kept").distinct()
    assert_rows_equal(verdicts, [(host, host != "farm") for host in [*counts, None]])


def compute_expected_metrics(text: str) -> tuple[tuple[int, ...], bool]:
    """Return reference quality metrics for a text and whether it fails any rule."""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    windows = [words[i : i + 8] for i in range(len(words) - 7)]
    repeat_starts = [i for i, window in enumerate(windows) if windows.count(window) > 1]
    metrics = (
        n_words,
        n_chars,
        n_symbols,
        n_uppercase,
        n_lines,
        repeated_lines,
        repeated_words,
    ) = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(re.findall("[A-Z]", text)),
        len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )
    return metrics, (
        n_words < 20
        or 10 * repeated_words > 3 * n_words
        or repeated_lines > n_lines / 2
        or n_symbols > n_words / 4
        or n_uppercase > n_chars / 2
        or not 2 <= n_chars / n_words <= 15
    )


def test_metrics_and_host_verdicts_match_brute_force(spark):
    rng, rows = random.Random(1), []
    noise_lines = ["menu", " ", GOOD, GOOD.upper(), "é | # |", "x" * 900]
    for host in range(25):
        noise_rate = rng.random()
        for _ in range(rng.randint(1, 15)):
            lines = rng.choices(noise_lines, k=6 * (rng.random() < noise_rate))
            text = "\n".join(
                [make_text(rng.randint(15, 60), seed=len(rows) + 9), *lines]
            )
            rows.append((len(rows), text, f"host{host}"))
    expected = [
        (doc_id, host, *compute_expected_metrics(text)) for doc_id, text, host in rows
    ]
    failures = {
        host: [failed for _, doc_host, _, failed in expected if doc_host == host]
        for _, _, host in rows
    }
    raw_rates = list(map(fmean, failures.values()))
    mean_inverse_size = fmean(1 / len(f) for f in failures.values())
    mean = fmean(raw_rates)
    strength = (1 - mean_inverse_size) / (
        pvariance(raw_rates) / (mean * (1 - mean)) - mean_inverse_size
    ) - 1
    smoothed_rates = {
        host: (sum(f) + mean * strength) / (len(f) + strength)
        for host, f in failures.items()
    }
    assert 3 < sum(rate > 0.5 for rate in smoothed_rates.values()) < 22

    result = evaluate_quality(make_docs_with_hosts(spark, rows))
    assert_rows_equal(
        result.select("doc_id", *MEASURES, "host_failure_rate", "kept"),
        [
            (
                doc_id,
                *metrics,
                smoothed_rates[host],
                not failed and smoothed_rates[host] <= 0.5,
            )
            for doc_id, host, metrics, failed in expected
        ],
    )


def test_recovers_beta_prior_from_noisy_rates():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 40, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = fit_beta_prior(rates.mean(), rates.var(), (1 / sizes).mean())
    assert prior == pytest.approx((2, 8), rel=0.05)


def test_host_at_failure_threshold_is_not_blocked(spark):
    result = evaluate_quality(
        make_docs_with_hosts(spark, [(1, GOOD, "half"), (2, BAD, "half")])
    )
    assert_rows_equal(
        result.select("host_failure_rate", "kept"), [(0.5, True), (0.5, False)]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_documents()]
    result = evaluate_quality(make_docs_with_hosts(spark, rows)).select(
        "doc_id", "host_blocked"
    )
    assert_rows_equal(result, [(doc_id, False) for doc_id, _, _ in rows])
    assert evaluate_quality(make_docs_with_hosts(spark, [])).collect() == []


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_corpus_dir"])
def test_query_matches_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = queries.quality_verdicts(spark, data_dir)
    samples.assert_columns_match_sql(
        result, queries_sql.QUALITY_VERDICTS_COLUMNS, data_dir
    )
    assert result.where("kept AND base_failed").isEmpty()
