"""Scores for how closely a counter's traffic resembles that of a scenic route."""

from collections import Counter

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    xxhash64,
)

from roadflow.operators.execution import materialize, run_concurrently
from roadflow.operators.reshape import union_by_name

RIDGE_PENALTY = 1e-4
# The optimiser sums partitions in completion order, so the last digits are non-deterministic.
SCORE_DECIMALS = 6


def holiday_scores(profiles: DataFrame, n_folds: int = 4) -> DataFrame:
    """Estimate ``score``, the probability that a counter is ``on_route`` given its profile.

    A logistic regression on the monthly shares and the traffic level is fitted once per fold and
    scores only the held-out fold. Folds are assigned by profile hash, so counters with identical
    data share a fold and cannot leak each other's label.
    """
    features = array_append(
        transform("shares", lambda share: sqrt(share)), log("total")
    )
    examples = materialize(
        profiles.select(
            "point_id",
            "on_route",
            col("on_route").cast("double").alias("label"),
            array_to_vector(features).alias("features"),
            pmod(xxhash64("shares"), lit(n_folds)).alias("fold"),
        )
    )
    label_counts = examples.groupBy("fold", "on_route").count().collect()

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        train_counts = Counter()
        for other_fold, on_route, count in label_counts:
            if other_fold != fold:
                train_counts[on_route] += count
        return _fit_and_score(
            examples.where(is_held_out), examples.where(~is_held_out), train_counts
        )

    scored = union_by_name(
        run_concurrently(profiles.sparkSession, score_fold, range(n_folds))
    )
    return scored.select(
        "point_id", "on_route", F.round("score", SCORE_DECIMALS).alias("score")
    )


def _fit_and_score(
    test_df: DataFrame, train_df: DataFrame, label_counts: Counter
) -> DataFrame:
    """Fit on ``train_df`` and score ``test_df``. Use the smoothed base rate if a class is absent."""
    if not (label_counts[True] and label_counts[False]):
        return test_df.withColumn(
            "score", lit((label_counts[True] + 1) / (label_counts.total() + 2))
        )
    # With so few features, reweighted least squares needs far fewer passes than gradient descent.
    logistic = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, predictionCol="score"
    )
    return logistic.fit(train_df).transform(test_df)
