"""Allow or block pages by URL, using explicit rules first and a trained classifier as fallback.

The classifier is a logistic regression on hashed character n-grams of host and path. Features and
scores are Spark SQL expressions, and MLlib fits the weights, so every step runs in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from roadflow.llm import corpus
from roadflow.operators.execution import materialize

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_L2 = 1e-5
_TRAINING_TASKS = 4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """A linear model of the log-odds of blocking: a bias and one weight per hashed feature."""

    bias: float
    weights: Sequence[float]


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.
    The longest matching rule applies, with ties broken by longer host, then by rule order. If no
    rule matches, a page is blocked when its probability exceeds ``threshold``. Needs no shuffle.

    The host follows the first ``://`` and is ASCII-lowercased; query and fragment are ignored. A
    null URL, or one without ``://``, has an empty host and path and is scored by the bias alone.
    Each input row produces one output row, including duplicates. Other columns are ignored. URLs
    are never truncated, and empty input returns no rows.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.select("page_id", *_extract_host_and_path())
        .withColumns(
            {"winner": best_match, "features": _hash_features(len(model.weights))}
        )
        .withColumn("block_probability", _block_probability(model))
        .select(
            "page_id",
            "host",
            "path",
            col("winner")[0].alias("rule"),
            coalesce(col("winner")[1], model_verdict).alias("verdict"),
            "block_probability",
        )
    )


def train_url_model(
    labelled_urls: DataFrame,
    n_features: int = 2**15,
    max_examples: int = 20_000,
    steps: int = 30,
) -> UrlModel:
    """Fit the classifier to ``url`` and ``blocked`` in at most ``steps`` L-BFGS iterations.

    Trains on at most ``max_examples`` rows, sampled by hash after dropping nulls and duplicates.
    If only one label is present, the model always predicts it. With no training rows, it always
    predicts a probability of 0.5.
    """
    examples = materialize(
        labelled_urls.select("url", col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(max_examples)
        .repartition(_TRAINING_TASKS, "url")
        .select("label", *_extract_host_and_path())
        .select("label", _encode_ngrams().alias("grams"))
    )
    if examples.isEmpty():
        return UrlModel(0.0, [0.0] * n_features)
    hashing_tf = HashingTF(
        numFeatures=n_features, binary=True, inputCol="grams", outputCol="present"
    )
    normalizer = Normalizer(inputCol="present", outputCol="features")
    regression = LogisticRegression(
        maxIter=steps, regParam=_L2, standardization=False, family="binomial"
    )
    model = regression.fit(normalizer.transform(hashing_tf.transform(examples)))
    return UrlModel(model.intercept, model.coefficients.toArray().tolist())


def _extract_host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return corpus.lower_ascii(host).alias("host"), path.alias("path")


def _encode_ngrams() -> Column:
    """Hash each character n-gram of ``host`` and ``path``, namespaced by its source column."""

    def hash_ngrams(col_name: str) -> Column:
        text = corpus.lower_ascii(col(col_name))
        # A lookahead yields overlapping n-grams in one pass, regardless of URL length.
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))")) for n in GRAM_LENGTHS
        ]
        return transform(
            concat(*ngrams), lambda ngram: F.hash(concat(lit(col_name), ngram))
        )

    return concat(hash_ngrams("host"), hash_ngrams("path"))


def _hash_features(n_features: int) -> Column:
    """Return distinct feature indices, matching ``HashingTF``, which hashes integers like SQL."""
    return array_distinct(
        transform(_encode_ngrams(), lambda ngram: pmod(F.hash(ngram), n_features))
    )


def _block_probability(model: UrlModel) -> Column:
    """Compute the block probability, treating ``features`` as an L2-normalized binary vector."""
    weights = corpus.nested_literal(list(model.weights), "array<double>")
    weight_sum = aggregate(
        "features", lit(0.0), lambda acc, feature: acc + weights[feature]
    )
    norm = sqrt(greatest(size("features"), lit(1)))
    return 1 / (1 + exp(-(model.bias + weight_sum / norm)))
