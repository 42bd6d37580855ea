"""Tests for the generic operators against brute force, with rows spread over many partitions."""

import random
from collections import defaultdict
from itertools import groupby, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadflow.functions.periods import Calendar
from roadflow.operators import graph, reshape
from roadflow.operators.blocks import sum_vectors, pack_blocks
from roadflow.operators.dedup import first_per_key, last_per_key
from roadflow.operators.execution import run_concurrently
from roadflow.operators.grid import Monthly, complete_months
from roadflow.operators.ordering import with_position, with_position_in_group
from roadflow.operators.ranking import top_per_group
from roadflow.operators.versions import version_history
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def test_deduplication_takes_all_columns_from_selected_row(spark):
    df = make_df(
        spark,
        "key string, time int, tie int, value string",
        [
            ("a", 1, 9, None),
            ("a", 2, 1, "middle"),
            ("a", 2, 2, None),
            ("a", 2, 2, None),
            (None, 1, 1, "x"),
            (None, 2, 1, "y"),
        ],
    )
    assert_rows_equal(
        first_per_key(df, ["key"], ["time"]), [("a", 1, 9, None), (None, 1, 1, "x")]
    )
    assert_rows_equal(
        last_per_key(df, ["key"], ["time", "tie"]),
        [("a", 2, 2, None), (None, 2, 1, "y")],
    )


@given(
    st.lists(
        st.tuples(st.sampled_from([None, "", "a", "b"]), st.none() | st.integers(-1, 1))
    )
)
def test_top_per_group_keeps_ties_and_all_null_groups(spark, rows):
    def get_group_max(key):
        return max(
            (n for row_key, n in rows if row_key == key and n is not None), default=None
        )

    top_df = top_per_group(make_df(spark, "key string, n int", rows), ["key"], "n")
    assert_rows_equal(top_df, [(key, n) for key, n in rows if n == get_group_max(key)])


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, "Å", "a", "😀", "￿"]), n) for n in range(900)
    ]
    numbered_df = with_position(
        make_df(spark, "name string, n int", rows), ["name", "n"]
    )
    assert numbered_df.rdd.getNumPartitions() > 5
    expected = [
        (*row, row_num)
        for row_num, row in enumerate(sorted(rows, key=nulls_last), start=1)
    ]
    assert [tuple(row) for row in numbered_df.collect()] == expected


def test_row_numbers_restart_per_group_with_skewed_keys(spark, as_if_large):
    rows = [("hot" if n % 3 else [None, "a", "z"][n % 9 // 3], -n) for n in range(600)]
    expected = [
        (*row, row_num)
        for _, group in groupby(sorted(rows, key=nulls_last), key=lambda row: row[0])
        for row_num, row in enumerate(group, start=1)
    ]
    df = make_df(spark, "key string, n int", rows)
    assert_rows_equal(with_position_in_group(df, ["key"], ["n"]), expected)


def test_collect_distinct_keeps_first_seen_order_and_distinguishes_null_from_na(spark):
    df = make_df(
        spark,
        "key int, place int, road string",
        [
            (1, 4, "A"),
            (1, 1, "B"),
            (1, 5, "B"),
            (1, 2, None),
            (1, 3, "NA"),
            (2, 6, ""),
        ],
    )
    result_df = reshape.collect_distinct_in_order(
        df, ["key"], "place", {"roads": "road"}
    )
    assert_rows_equal(result_df, [(1, 5, "B, NA, NA, A"), (2, 1, "")])


class TestGrid:
    FIGURES = [("a", 2021, 7, 1), ("a", 2022, 6, None), ("stranger", 2020, 8, 3)]

    def grid(self, spark, metrics, period_filter=None):
        members_df = make_df(spark, "id string", [("a",), ("silent",)])
        metrics = make_df(spark, "id string, year int, month int, n int", metrics)
        extra_df = make_df(
            spark,
            "id string, year int, month int, extra int",
            [
                ("a", 2022, 7, 9),
                ("a", 2022, 8, 9),
            ],
        )
        history = Calendar((2020, 2021, 2022))
        summer = Calendar((2022,), (7, 8))
        return complete_months(
            members_df,
            Monthly(metrics, "id", history),
            period_filter,
            Monthly(extra_df, "id", summer),
        )

    def test_derives_years_and_months_from_member_data_only(self, spark):
        observed = {("a", 2021, 7): (1, None), ("a", 2022, 7): (None, 9)}
        cells = product(["a", "silent"], [2021, 2022], [6, 7])
        expected = [cell + observed.get(cell, (None, None)) for cell in cells]
        assert_rows_equal(self.grid(spark, self.FIGURES), expected)

    def test_filtered_grid_includes_months_observed_only_outside_filter(self, spark):
        filtered_df = self.grid(spark, self.FIGURES, Calendar((2020, 2022), (7, 8)))
        assert_rows_equal(
            filtered_df, [("a", 2022, 7, None, 9), ("silent", 2022, 7, None, None)]
        )

    def test_period_filter_can_fall_outside_either_calendar(self, spark):
        filtered_df = self.grid(spark, self.FIGURES, Calendar((2021,), (7,)))
        assert_rows_equal(
            filtered_df, [("a", 2021, 7, 1, None), ("silent", 2021, 7, None, None)]
        )
        assert_rows_equal(self.grid(spark, self.FIGURES, Calendar((1999,))), [])

    def test_empty_metrics_produce_one_null_period_row_per_member(self, spark):
        assert_rows_equal(
            self.grid(spark, []), [(member, *[None] * 4) for member in ("a", "silent")]
        )
        assert_rows_equal(self.grid(spark, [], Calendar((2022,), (7,))), [])


@pytest.mark.parametrize("max_rows_per_key", [10_000, 50, 0])
def test_version_history_is_unaffected_by_hot_key_splitting(
    spark, as_if_large, max_rows_per_key
):
    rng = random.Random(1)
    histories = {
        "restless": [rng.choice([None, 1, 2]) for _ in range(300)],
        "steady": [7] * 300,
        "long runs": [None] * 200 + [1] * 3 + [None] * 200,
        None: [1, 1, 2, 1],
        "once": [None],
    }
    expected = []
    for key, values in histories.items():
        start = 0
        for version, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            expected.append(
                (key, version, value, start, end if values[end:] else None, end - start)
            )
            start = end

    rows = [
        (key, *record)
        for key, values in histories.items()
        for record in enumerate(values)
    ]
    df = make_df(
        spark, "key string, time int, value int", rng.sample(rows * 2, 2 * len(rows))
    )
    assert_rows_equal(
        version_history(df, ["key"], "time", ["value"], max_rows_per_key), expected
    )


def make_random_memberships(seed: int) -> set[tuple[int, int]]:
    """Generate (node, hub) pairs for many small hubs and three overlapping high-degree hubs."""
    rng = random.Random(seed)
    small_hub_pairs = {(rng.randrange(200), rng.randrange(3, 120)) for _ in range(260)}
    return small_hub_pairs | {
        (node, hub) for hub in range(3) for node in rng.sample(range(60), 25)
    }


def build_adjacency(memberships) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for (node, hub), (other_node, other_hub) in product(memberships, repeat=2):
        if hub == other_hub and node != other_node:
            adjacency[node].add(other_node)
    return adjacency


@pytest.mark.parametrize("max_paired_hub", [1, 3, 100])
def test_neighbour_counts_are_exact_with_or_without_pair_enumeration(
    spark, max_paired_hub
):
    memberships = make_random_memberships(2)
    df = make_df(spark, "node long, hub long", memberships)
    counts_df = graph.neighbour_counts(df, max_paired_hub)
    assert_rows_equal(
        counts_df,
        [
            (node, len(neighbours))
            for node, neighbours in build_adjacency(memberships).items()
        ],
    )


def test_connected_components_span_long_chains(spark):
    chain = random.Random(3).sample(range(1000, 1150), 150)
    edges = {
        (node, 1000 + i + offset) for i, node in enumerate(chain) for offset in (0, 1)
    }
    memberships = make_random_memberships(3) | edges

    adjacency = build_adjacency(memberships)
    component_by_node = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += adjacency[node]

    components_df = graph.connected_groups(
        make_df(spark, "node long, hub long", memberships)
    )
    assert_rows_equal(
        components_df,
        [(node, root) for node, root in component_by_node.items() if node != root],
    )


def test_blocks_contain_each_row_once_and_stay_near_target_size(spark):
    df = spark.range(1005).selectExpr("id", "id < 1000 AS hot")
    blocks = pack_blocks(df, ["hot"], "id", df.id, block_size=100).collect()
    assert sorted(item for block in blocks for item in block["items"]) == list(
        range(1005)
    )
    assert len(blocks) == 11 and max(len(block["items"]) for block in blocks) < 150


def test_vectors_are_summed_elementwise_per_group(spark):
    df = make_df(
        spark, "key int, v array<int>", [(None, [1, 2]), (None, [10, 20]), (1, [5, 6])]
    )
    assert_rows_equal(sum_vectors(df, ["key"], "v"), [(None, [11, 22]), (1, [5, 6])])


def test_run_concurrently_raises_after_remaining_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: results.append(1 / x), [0, 1, 2])
    assert sorted(results) == [0.5, 1.0]
