"""Tests for query behaviour on large and skewed data, based on the executed physical plans."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, spark_partition_id

from roadflow.analysis import validation
from roadflow.analysis.figures import get_latest_traffic
from roadflow.analysis.register import route_points
from roadflow.operators import sizing, versions
from roadflow.operators.dedup import last_per_key, last_per_key_in_bulk
from roadflow.operators.execution import (
    materialize,
    materialize_sized,
    materialize_with_sum,
)
from roadflow.operators.joins import (
    make_broadcast_prefilter,
    salted_lookup_join,
    split_by_bloom_filter,
    with_group_totals,
)
from roadflow.operators.ranking import top_per_group
from roadflow.plans import catalog, indices, quality, report
from roadflow.plans.study import Study
from roadflow.plans.views import indices as index_views
from roadflow.plans.views import register as register_views
from roadflow.sources import extracts, merging, responses
from roadflow.sources.inputs import InputReader
from roadflow.sources.tables import save_table, write_table
from tests.comparing import assert_rows_equal
from tests.datasets import index, point, traffic, write_inputs

HOT_KEY_SIZE = 1500


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark, with_conf):
    """Return a DataFrame with a third of its rows on one key, lowering the AQE skew thresholds."""
    with_conf(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    columns = (
        "if(id % 3 = 0, NULL, id) AS key",
        "md5(string(id)) AS text",
        "1 + id DIV 1e9BD AS n",
    )
    return spark.range(0, 9000, numPartitions=8).selectExpr(*columns)


def test_group_totals_use_skew_join_for_hot_key(lopsided):
    assert "skew=true" in get_executed_plan(
        with_group_totals(lopsided, ["key"], F.sum("n"))
    )


def test_top_per_group_uses_skew_join_when_all_hot_key_rows_tie(lopsided):
    plan = get_executed_plan(top_per_group(lopsided, ["key"], "n"))
    assert "skew=true" in plan and "Window" not in plan


def test_salting_distributes_hot_key_without_aqe(lopsided, with_conf):
    with_conf({"spark.sql.adaptive.enabled": False})
    joined_df = salted_lookup_join(
        lopsided, lopsided.groupBy("key").count(), ["key"], "text"
    )
    rows = joined_df.select("count", spark_partition_id()).collect()
    assert Counter(size for size, _ in rows) == {3000: 3000, 1: 6000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 500


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed inputs in which all routes share one name and one hot link.

    Each route also has its own link with one point, and the hot link has ``HOT_KEY_SIZE`` points.
    """
    ids = range(HOT_KEY_SIZE)
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        points=[
            point(n, f"P{n}", link_id=min(n, HOT_KEY_SIZE))
            for n in range(2 * HOT_KEY_SIZE)
        ],
        routes=[(n, "Alfa", None) for n in ids],
        route_links=[
            (n, min(n, HOT_KEY_SIZE), n % HOT_KEY_SIZE, "Alfa", 1.0)
            for n in range(2 * HOT_KEY_SIZE)
        ],
        monthly_traffic=[traffic(f"P{n}", 2022, 7, 5) for n in ids],
        point_indices=[index(f"P{n}", 2022, 7, 0.0, 1, 1) for n in ids],
    )


@pytest.mark.parametrize("broadcast_up_to", ["10m", -1])
@pytest.mark.parametrize(
    "query, n_rows",
    [
        (catalog.shared_link_points, HOT_KEY_SIZE**2),
        (register_views.point_route_candidates, HOT_KEY_SIZE**2 + HOT_KEY_SIZE),
        (register_views.section_points, 2 * HOT_KEY_SIZE**2),
        (report.route_seasonal_profile, 2 * HOT_KEY_SIZE**2),
        (report.observed_series, HOT_KEY_SIZE**2),
        (report.route_index_slice, HOT_KEY_SIZE**2),
    ],
)
def test_fan_out_join_output_is_distributed_across_partitions(
    spark, crowded_dir, with_conf, query, n_rows, broadcast_up_to
):
    with_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    partition_ids_df = query(spark, crowded_dir).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        size for _, size in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 4


@pytest.mark.parametrize("keep", [materialize, materialize_sized])
def test_materialized_results_survive_executor_loss_and_source_overwrite(
    spark, tmp_path, keep
):
    materialized_df = keep(
        save_table(spark.range(100), tmp_path / "source").repartition(3)
    )
    write_table(spark.range(0), tmp_path / "source")
    # Simulate executor loss by dropping shuffle outputs and cached blocks, as Spark does.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(row_id for (row_id,) in materialized_df.collect()) == list(range(100))


def test_traffic_deduplication_aggregates_before_shuffle_without_sorting(
    spark, example_dir
):
    plan = get_executed_plan(
        get_latest_traffic(InputReader(spark, example_dir)["monthly_traffic"])
    )
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_max_by", plan)
    assert "Sort" not in plan


def test_index_query_uses_predicate_pushdown_and_column_pruning(
    spark, example_dir, with_conf
):
    with_conf({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(indices.index_all_levels(spark, example_dir))
    (scan,) = [line for line in plan.splitlines() if "point_indices.parquet" in line]
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    for predicate in (
        "In(year",
        "In(month",
        "EqualTo(day_type,ALL)",
        "EqualTo(period,month)",
    ):
        assert predicate in pushed_filters
    assert "index_total" not in read_schema
    assert "struct<source_order:bigint,point_id:string,link_id:bigint>" in plan


def test_broadcast_prefilter_applies_only_within_size_limit(spark, example_dir):
    inputs = InputReader(spark, example_dir)
    watchlist_df = inputs["watchlist"]
    traffic_df = inputs["monthly_traffic"]
    assert make_broadcast_prefilter(watchlist_df, "point_id")(traffic_df).count() == 2
    assert (
        make_broadcast_prefilter(watchlist_df, "point_id", max_bytes=100)(traffic_df)
        is traffic_df
    )


def test_route_summaries_are_broadcast_only_within_size_limit(
    spark, awkward_dir, as_if_large
):
    study = Study(spark, awkward_dir)
    tables = study.route_members, study.inputs["point_spans"]
    broadcast_df = route_points(*tables)
    salted_df = route_points(*tables, max_broadcast_bytes=100)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "_lane" not in get_executed_plan(broadcast_df)
    assert "Broadcast" not in get_executed_plan(
        salted_df
    ) and "_lane" in get_executed_plan(salted_df)
    assert_rows_equal(broadcast_df, salted_df)


@pytest.mark.parametrize("n_kept", [0, 1, 50])
def test_materialize_with_sum_counts_each_row_once(spark, as_if_large, n_kept):
    df = spark.range(100).join(spark.range(100).where(f"id < {n_kept}"), "id")
    materialized_df, total = materialize_with_sum(df, nullif("id", lit(0)))
    assert total == sum(range(n_kept))
    assert_rows_equal(materialized_df, [(n,) for n in range(n_kept)])


def test_year_partitioned_inputs_use_partition_pruning(spark, example_dir, tmp_path):
    indices_df = InputReader(spark, example_dir)["point_indices"]
    indices_df.write.partitionBy("year").parquet(
        str(tmp_path / "point_indices.parquet")
    )
    plan = get_executed_plan(Study(spark, tmp_path).season_indices)
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2019,2020,2021,2022\)", plan)


def test_status_filter_does_not_duplicate_parsing(spark, awkward_dir):
    inputs = InputReader(spark, awkward_dir)
    lines_df = extracts.get_valid_lines(
        extracts.parse_extracts(inputs["traffic_extracts"])
    )
    entries_df = responses.get_accepted_entries(
        responses.parse_responses(inputs["index_responses"])
    )
    assert get_executed_plan(lines_df).count("split(") == 1
    assert get_executed_plan(entries_df).count("from_json(") == 1


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return n_written + sum(
            count_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_route_indices_are_shuffled_once(spark, crowded_dir, as_if_large):
    assert (
        count_shuffled_rows(index_views.all_route_indices(spark, crowded_dir), "month")
        == HOT_KEY_SIZE
    )
    assert (
        count_shuffled_rows(
            index_views.all_route_indices(spark, crowded_dir), "fetched_at"
        )
        == HOT_KEY_SIZE
    )


@pytest.mark.parametrize("max_rows_per_key", [0, 100, 10_000])
def test_bulk_deduplication_matches_last_per_key_at_any_hot_key_threshold(
    spark, max_rows_per_key
):
    df = spark.range(600).selectExpr(
        "if(id % 3 = 0, NULL, id % 20) AS key", "id % 7 AS n", "id"
    )
    args = df.union(df), ["key", "n"], ["id"]
    expected_df = last_per_key(*args)
    key_filter_df = df.where("id % 20 < 5")
    assert_rows_equal(last_per_key_in_bulk(*args, None, max_rows_per_key), expected_df)
    filtered_df = last_per_key_in_bulk(*args, key_filter_df, max_rows_per_key)
    assert_rows_equal(filtered_df, expected_df.where("key < 5"))


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark, lopsided):
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(lopsided, keys_df, ["key"])
    assert_rows_equal(candidates_df.union(unmatched_df), lopsided)
    assert unmatched_df.where("key IS NULL OR key < 100").isEmpty()
    assert candidates_df.where("key >= 100").count() < 10


def test_table_read_shuffles_only_potentially_changed_rows(
    spark, crowded_dir, tmp_path, as_if_large
):
    indices_df = InputReader(spark, crowded_dir)["point_indices"]
    table = merging.get_index_table(spark, tmp_path)
    changes_df = indices_df.where("point_id = 'P7'")
    table.start_with(indices_df)
    table.commit(changes_df)
    assert_rows_equal(table.read(), indices_df)
    assert count_shuffled_rows(table.read(), "fetched_at") < 10
    assert (
        count_shuffled_rows(
            table.read(0, changes_df.select("point_id", "year")), "fetched_at"
        )
        < 10
    )


def test_unknown_point_check_deduplicates_ids_before_join(
    spark, crowded_dir, monkeypatch
):
    captured_dfs = []
    inputs = InputReader(spark, crowded_dir)
    monkeypatch.setattr(
        validation, "materialize_sized", lambda df: captured_dfs.append(df) or df
    )
    validation.inspect_indices(
        inputs["point_indices"], inputs["points"].where("point_id != 'P7'")
    )
    (unknown_ids_df,) = captured_dfs
    plan = unknown_ids_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join.*\n *:- Aggregate", plan)
    assert_rows_equal(unknown_ids_df, [("P7",)])


def test_index_consistency_check_bounds_partition_size(spark, crowded_dir, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", HOT_KEY_SIZE // 15)
    issues_df = quality.index_consistency_check(spark, crowded_dir)
    plan = issues_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange.*\n.*partial_max_by", plan)
    assert issues_df.rdd.getNumPartitions() == 15


@pytest.mark.parametrize("n_keys", [1, 1500])
def test_version_history_bounds_partition_size(spark, monkeypatch, n_keys):
    def record_partition_sizes(df, part):
        partition_sizes.extend(
            Counter(df.select(spark_partition_id()).collect()).values()
        )
        return original_runs(df, part)

    partition_sizes = []
    original_runs = versions._runs
    monkeypatch.setattr(versions, "_runs", record_partition_sizes)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    input_df = spark.range(3000).selectExpr(
        f"id % {n_keys} AS key", "id AS time", "id AS value"
    )
    assert (
        versions.version_history(input_df, ["key"], "time", ["value"], 100).count()
        == 3000
    )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 400
