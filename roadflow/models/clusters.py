"""Cluster counters by seasonal profile, such as commuter roads, summer roads or winter closures."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from roadflow.functions.measures import stable_sum
from roadflow.functions.periods import ALL_MONTHS
from roadflow.operators.execution import materialize, run_concurrently

# k-means can converge to a poor local optimum, so run it this many times and keep the best fit.
RESTARTS = 4
PROFILES_PER_PARTITION = 200_000


class Clustering(NamedTuple):
    """Each counter's ``cluster`` and ``distance``, and each cluster's ``mean_shares``."""

    members: DataFrame
    clusters: DataFrame


def cluster_profiles(
    profiles: DataFrame, season_months: Sequence[int], n_clusters: int = 4
) -> Clustering:
    """Cluster seasonal profiles with k-means, numbering clusters from 0 by ascending summer share."""
    assignments = materialize(
        _assign_groups(profiles.select("point_id", "shares"), n_clusters)
    )

    n_points = count("*")
    means = [stable_sum(f"shares[{month - 1}]") / n_points for month in ALL_MONTHS]
    summer_share = _summer_share("mean_shares", season_months).alias("summer_share")
    cluster_stats = struct(summer_share, "mean_shares", "n_points", "group")
    clusters = materialize(
        assignments.groupBy("group")
        .agg(n_points.alias("n_points"), array(*means).alias("mean_shares"))
        .agg(sort_array(collect_list(cluster_stats)).alias("ranked"))
        .select(posexplode("ranked").alias("cluster", "described"))
        .select("cluster", "described.*")
    )

    squared_distance = " + ".join(
        f"pow(shares[{m - 1}] - mean_shares[{m - 1}], 2)" for m in ALL_MONTHS
    )
    # The broadcast side has at most n_clusters rows.
    members = assignments.join(broadcast(clusters), "group").select(
        "point_id",
        _summer_share("shares", season_months).alias("summer_share"),
        "cluster",
        sqrt(expr(squared_distance)).alias("distance"),
    )
    return Clustering(members, clusters.drop("group"))


def _assign_groups(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add a ``group`` column with each profile's cluster from the lowest-cost k-means run."""
    profiles = materialize(profiles)
    n_profiles, n_distinct = profiles.agg(count("*"), count_distinct("shares")).first()
    k = min(n_clusters, n_distinct)
    if k < 2:
        return profiles.withColumn("group", lit(0))

    # MLlib samples initial centroids per partition. Partitioning and sorting based only on the
    # data makes the initialization, and therefore the result, deterministic.
    n_partitions = max(math.ceil(n_profiles / PROFILES_PER_PARTITION), 2)
    partitioned = profiles.repartition(n_partitions, "point_id").sortWithinPartitions(
        "point_id"
    )
    vectors = materialize(partitioned.withColumn("features", array_to_vector("shares")))

    def fit(seed: int) -> KMeansModel:
        # Each initialization step adds at least one centroid, even among near-identical profiles.
        k_means = KMeans(
            k=k, initSteps=k, seed=seed, maxIter=200, tol=1e-7, predictionCol="group"
        )
        return k_means.fit(vectors)

    models = run_concurrently(profiles.sparkSession, fit, range(RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def _summer_share(shares_col: str, season_months: Sequence[int]) -> Column:
    return expr(" + ".join(f"{shares_col}[{month - 1}]" for month in season_months))
