"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import math
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32

from roadflow.llm import queries, queries_sql
from roadflow.llm.url_examples import RULES, generate_synthetic_examples
from roadflow.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.comparing import assert_rows_equal, rows_of
from tests.llm import samples
from tests.llm.samples import make_unique_words

ALWAYS_BLOCK_MODEL = UrlModel(bias=3.0, weights=[0.0] * 8)


def pages(spark, urls):
    df = samples.table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())
    return samples.with_conflicting_columns(df)


def make_labelled_urls_df(spark, rows):
    df = samples.table(spark, rows, url=pa.string(), blocked=pa.bool_())
    return samples.with_conflicting_columns(df)


def test_parses_host_and_path_from_edge_case_urls(spark):
    expected = {
        "HTTPS://WWW.Example.COM/Path/İ?q=/x#f": ("www.example.com", "/Path/İ"),
        "x://Éa.org:80?u=http://b.org/c": ("Éa.org:80", ""),
        "://a.org#/b": ("a.org", ""),
        "file:///tmp/a\nb": ("", "/tmp/a\nb"),
        "http://a.org/" + "é" * 200_000: ("a.org", "/" + "é" * 200_000),
        "a.org/b": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    result = classify_urls(pages(spark, expected), ALWAYS_BLOCK_MODEL).orderBy(
        "page_id"
    )
    assert rows_of(result.select("host", "path")) == list(expected.values())


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        Rule(BLOCK, "net", "/"),
        Rule(BLOCK, "net", "/en/ab"),
        Rule(ALLOW, "a.net", "/en/"),
        Rule(BLOCK, "a.net", "/en/"),
    ]
    expected = {
        "http://a.net/en/1": ("a.net/en/", ALLOW),
        "http://m.a.net/en/ab": ("a.net/en/", ALLOW),
        "http://ba.net/en/1": ("net/", BLOCK),
        "http://a.net/EN/1": ("net/", BLOCK),
        "http://a.net": (None, BLOCK),
        "http://planet/": (None, BLOCK),
    }
    result = classify_urls(pages(spark, expected), ALWAYS_BLOCK_MODEL, rules)
    assert rows_of(result.orderBy("page_id").select("rule", "verdict")) == list(
        expected.values()
    )
    samples.assert_no_python_udf_or_shuffle(result)


def test_classifies_unseen_hosts_by_host_and_path_features(spark):
    templates = [
        "{}-casino.com/a",
        "{}.com/poker/1",
        "{}-garden.com/a",
        "{}.com/news/1",
    ]
    names = make_unique_words(300, seed=1)
    rows = [
        (f"http://{templates[i % 4].format(name)}", i % 4 < 2)
        for i, name in enumerate(names)
    ]
    train_df = make_labelled_urls_df(
        spark, rows[:200] + [rows[0], (None, True), ("http://x/", None)]
    )
    model = train_url_model(train_df, n_features=2**12, steps=8)
    result = classify_urls(pages(spark, [url for url, _ in rows[200:]]), model).orderBy(
        "page_id"
    )
    assert [row.verdict == BLOCK for row in result.collect()] == [
        blocked for _, blocked in rows[200:]
    ]


@pytest.mark.parametrize("urls", [[], [None, "http://a.org/", "http://a.org/"]])
def test_empty_training_set_allows_all_urls(spark, urls):
    model = train_url_model(make_labelled_urls_df(spark, []), n_features=16)
    result = classify_urls(pages(spark, urls), model).select(
        "verdict", "block_probability"
    )
    assert_rows_equal(result, [(ALLOW, 0.5)] * len(urls))


@pytest.mark.parametrize("blocked", [False, True])
def test_single_class_model_always_predicts_that_class(spark, blocked):
    model = train_url_model(
        make_labelled_urls_df(spark, [("http://a.org/", blocked)]), n_features=16
    )
    result = classify_urls(pages(spark, ["http://b.com/c", None]), model).select(
        "verdict"
    )
    assert_rows_equal(result, [(BLOCK if blocked else ALLOW,)] * 2)


def spark_murmur3_hash(data: bytes) -> int:
    """Compute Spark's 32-bit MurmurHash3 variant, which mixes each trailing byte as a full block."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    aligned_len, state = len(data) // 4 * 4, 42
    blocks = [data[i : i + 4] for i in range(0, aligned_len, 4)] + [
        bytes([b]) for b in data[aligned_len:]
    ]
    for block in blocks:
        word = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        state = (rotate_left(state ^ word, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def brute_force_classify_url(url: str | None, model: UrlModel) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    ngrams = {
        part + text[i : i + n]
        for part, text in (("host", host), ("path", path.encode().lower().decode()))
        for n in (3, 4, 5)
        for i in range(len(text) - n + 1)
    }
    hashes = (
        spark_murmur3_hash(spark_murmur3_hash(ngram.encode()).to_bytes(4, "little"))
        for ngram in ngrams
    )
    features = {value % len(model.weights) for value in hashes}
    margin = model.bias + sum(model.weights[i] for i in features) / math.sqrt(
        len(features) or 1
    )
    matching_rules = [
        r
        for r in RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    verdict = rule.verdict if rule else BLOCK if margin > 0 else ALLOW
    return (
        host,
        path,
        rule and rule.host + rule.path,
        verdict,
        1 / (1 + math.exp(-margin)),
    )


@pytest.fixture(scope="module")
def model_and_held_out(spark):
    is_held_out = crc32("url") % 3 == 1
    examples = generate_synthetic_examples(spark)
    return train_url_model(examples.where(~is_held_out)), rows_of(
        examples.where(is_held_out)
    )


def test_verdicts_match_brute_force(spark, model_and_held_out):
    model, held_out = model_and_held_out
    urls = [url for url, _ in held_out] + [
        None,
        "",
        "x://É.Example.NET/en/É?a#b",
        "http://net",
    ]
    expected = [
        (page_id, *brute_force_classify_url(url, model))
        for page_id, url in enumerate(urls)
    ]
    assert_rows_equal(classify_urls(pages(spark, urls), model, RULES), expected)


def test_held_out_accuracy_requires_both_host_and_path(model_and_held_out):
    model, held_out = model_and_held_out

    def compute_accuracy(replacement: str) -> float:
        examples = (
            (re.sub("//([^/]*)(.*)", replacement, url), blocked)
            for url, blocked in held_out
        )
        return sum(
            (brute_force_classify_url(url, model)[-1] > 0.5) == blocked
            for url, blocked in examples
        ) / len(held_out)

    assert compute_accuracy(r"//\1\2") > 0.97
    assert max(compute_accuracy(r"//\1/1"), compute_accuracy(r"//example.com\2")) < 0.87


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_corpus_dir"])
def test_query_applies_rules_and_blocks_gambling_hosts(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    verdicts = queries.url_verdicts(spark, data_dir)
    rule_verdicts = verdicts.selectExpr(
        "*", "nvl2(rule, verdict, NULL) AS rule_verdict"
    )
    samples.assert_columns_match_sql(
        rule_verdicts, queries_sql.URL_VERDICTS_COLUMNS, data_dir
    )
    for host, verdict in (
        verdicts.where("rule IS NULL").select("host", "verdict").collect()
    ):
        if "casino" in host or "-" not in host:
            assert verdict == (BLOCK if "casino" in host else ALLOW)
