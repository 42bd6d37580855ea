"""Boundary tests for queries, using small synthetic tables and hand-computed expected results."""

import hashlib
import math
from datetime import datetime, timedelta
from functools import partial

import pytest

from roadflow import Settings
from roadflow.plans import (
    catalog,
    comparisons,
    estimates,
    indices,
    ingest,
    quality,
    report,
    seasons,
    series,
)
from roadflow.plans.views import traffic as traffic_views
from tests.comparing import assert_rows_equal
from tests.datasets import LATER_FETCHED_AT, index, point, traffic, write_inputs

YEARS = (2019, 2020, 2021, 2022)
SUMMER = (6, 7, 8)


@pytest.fixture
def network(tmp_path):
    """Return an input writer with points A and B on route 1, C on route 2 and D on no route."""
    return partial(
        write_inputs,
        tmp_path,
        points=[
            point(order, name, name, "EV6", county, link_id)
            for order, (name, county, link_id) in enumerate(
                [
                    ("A", "Nord", 10),
                    ("B", "Nord", 10),
                    ("C", None, 20),
                    ("D", "Nord", 99),
                ]
            )
        ],
        routes=[(1, "Alfa", None), (2, "Beta", None)],
        route_links=[(1, 10, 1, "Alfa", 1.0), (2, 20, 2, "Beta", 1.0)],
    )


def make_july_rows(point_id: str, *volumes: tuple | None) -> list[tuple]:
    """Build a July index row per (base, calculation) volume pair from 2019 on; None skips a year."""
    return [
        index(point_id, year, 7, 0.0, *pair)
        for year, pair in zip(YEARS, volumes)
        if pair
    ]


def test_exact_tie_is_rounded_consistently_across_tables(spark, network):
    tie_rows = [index("A", 2022, month, 1.0, 2000, 2127) for month in SUMMER]
    data_dir = network(
        point_indices=[*make_july_rows("A", (3, 7), (7, 11), (11, 3)), *tie_rows],
        monthly_traffic=[traffic("A", 2022, month, 5) for month in SUMMER],
    )
    assert_rows_equal(indices.chained_index(spark, data_dir), [("A", 1, 6.4)])
    assert (
        seasons.season_sheet(spark, data_dir)
        .where("months = 'jun-aug'")
        .first()["index"]
        == 6.4
    )
    for query in (report.route_index_slice, report.publication_index_tables):
        latest_df = query(spark, data_dir).where("index_period = '2021 - 2022'")
        assert_rows_equal(
            latest_df.select("juni", "summer").distinct(), [("6.4", "6.4")]
        )


def test_chained_index_requires_factor_for_every_year(spark, network):
    data_dir = network(
        point_indices=[
            *make_july_rows("A", (1, 2), (5, 0), (1, 1), (1, 1)),
            *make_july_rows("B", (1, 1), None, (1, 1), (1, 1)),
            *make_july_rows("C", (1, 1), (0, 5), (1, 1), (1, 1)),
        ]
    )
    assert_rows_equal(indices.chained_index(spark, data_dir), [("A", 1, -100.0)])


def test_route_chained_index_does_not_span_missing_years(spark, network):
    data_dir = network(
        point_indices=[
            *make_july_rows("A", (100, 110), None, (100, 50), (100, 300)),
            *make_july_rows("C", (0, 5), (4, 5)),
        ]
    )
    assert_rows_equal(
        indices.route_chained_index(spark, data_dir),
        [
            (1, 2018, 2019, 10.0),
            (1, 2020, 2021, -50.0),
            (1, 2020, 2022, 50.0),
            (1, 2021, 2022, 200.0),
            (2, 2019, 2020, 25.0),
        ],
    )


def test_contributions_sum_to_route_index(spark, network):
    index_rows = (
        make_july_rows("A", (100, 150), (10, 20))
        + make_july_rows("B", (300, 270))
        + make_july_rows("C", (None, 9))
    )
    assert_rows_equal(
        indices.point_index_contributions(spark, network(point_indices=index_rows)),
        [
            ("A", 2019, 1, 100, 150, 12.5, -10.0),
            ("B", 2019, 1, 300, 270, -7.5, 50.0),
            ("A", 2020, 1, 10, 20, 100.0, None),
            ("C", 2019, 2, 0, 9, None, None),
        ],
    )


def test_matched_panel_excludes_points_with_any_missing_volume(spark, network):
    index_rows = [
        index(
            point_id,
            year,
            month,
            0.0,
            None if (point_id, year, month) == ("B", 2019, 6) else 100,
            volume,
        )
        for point_id, volume in (("A", 110), ("B", 150))
        for year in YEARS
        for month in SUMMER
    ]
    panel_df = indices.matched_panel_index(
        spark, network(point_indices=index_rows + make_july_rows("C", (0, 1)))
    )
    assert_rows_equal(
        panel_df,
        [
            (1, 2019, 2, 1, 56.0, 10.0),
            *((1, year, 2, 1, 30.0, 10.0) for year in YEARS[1:]),
            (2, 2019, 1, 0, None, None),
        ],
    )


def test_county_index_groups_by_route_membership_and_counts_points_without_volumes(
    spark, network
):
    volumes = [(100, 120), (None, None), (0, 5), (200, 190), (1, 9)]
    index_rows = [
        row
        for point_id, pair in zip("ABCDX", volumes)
        for row in make_july_rows(point_id, pair)
    ]
    assert_rows_equal(
        indices.county_index_table(spark, network(point_indices=index_rows)),
        [
            ("Nord", True, 2019, 2, 20.0),
            (None, True, 2019, 1, None),
            ("Nord", False, 2019, 1, -5.0),
        ],
    )


def test_weekday_and_weekend_indices_are_computed_separately(spark, network):
    data_dir = network(
        point_indices=[
            index("A", 2022, 7, 0.0, 1, 1, "WEEKDAY"),
            index("A", 2022, 7, 0.0, 500, 600, "WEEKDAY", fetched_at=LATER_FETCHED_AT),
            index("B", 2022, 8, 0.0, 250, 200, "WEEKEND"),
            index("B", 2022, 8, 0.0, 1, 9, "weekend"),
            index("B", 2022, 8, 0.0, 1, 9),
            index("C", 2022, 7, 0.0, 10, 0, "WEEKDAY"),
        ]
    )
    expected = [(1, 2022, 20.0, -20.0, 0.25), (2, 2022, -100.0, None, None)]
    assert_rows_equal(indices.day_type_index(spark, data_dir), expected)


def test_busiest_points_are_selected_per_year(spark, example_dir):
    assert_rows_equal(
        comparisons.busiest_point_by_year(spark, example_dir).drop("point_label"),
        [
            (2021, "Alfa", "T1", 900, -10.0, None, None, False),
            (2022, "Alfa", "T1", 1000, 10.0, 900, -10.0, True),
            (2022, "Alfa", "T2", 1000, 50.0, None, None, False),
            (2022, "Beta", "T3", 500, 25.0, None, None, False),
        ],
    )


def test_panel_includes_point_once_per_roster_and_drops_unmatched_indices(
    spark, network
):
    data_dir = network(
        watchlist=[("A", "Vest")],
        monthly_traffic=[traffic("A", 2022, 7, 70), traffic("B", 2022, 5, 50)],
        point_indices=[
            index(point_id, 2022, month, 1.5, 2, 3)
            for point_id in "AB"
            for month in (5, 7, 8)
        ],
    )
    nulls, index_values = (None,) * 3, (1.5, 2, 3)
    assert_rows_equal(
        series.point_month_panel(spark, data_dir).drop("point_label", "year"),
        [
            ("route", "Alfa", "A", 5, None, *nulls),
            ("route", "Alfa", "A", 7, 70, *index_values),
            ("route", "Alfa", "B", 5, 50, *nulls),
            ("route", "Alfa", "B", 7, None, *index_values),
            ("route", "Beta", "C", 5, None, *nulls),
            ("route", "Beta", "C", 7, None, *nulls),
            ("watchlist", "Vest", "A", 7, 70, *index_values),
        ],
    )


def test_shared_link_is_assigned_to_first_route_and_reported_for_both(spark, network):
    link_routes = [(10, 2), (10, 1), (10, 1), (20, 2), (20, 2), (30, 1)]
    data_dir = network(
        route_links=[
            (order, link_id, route_id, None, None)
            for order, (link_id, route_id) in enumerate(link_routes)
        ],
        routes=[(1, "Alfa", None), (2, "Beta", None), (3, None, None)],
    )
    assert_rows_equal(
        catalog.shared_link_points(spark, data_dir),
        [
            (point_id, *candidate)
            for point_id in "AB"
            for candidate in [(2, 10, 1, 0, True), (1, 10, 2, 1, False)]
        ],
    )
    assert_rows_equal(
        catalog.route_monitoring_coverage(spark, data_dir),
        [
            (1, "Alfa", 2, 1, 0, 2),
            (2, "Beta", 2, 2, 3, 0),
            (3, None, 0, 0, 0, 0),
        ],
    )


def test_network_inventory_includes_routes_from_either_table(spark, network):
    data_dir = network(
        routes=[(1, "Alfa", b"\x00\xff"), (3, None, b"")],
        route_links=[
            (1, 10, 1, "Old", 1.0),
            (2, 10, 1, "Old", 1.0),
            (3, 20, 2, "Beta", 1.0),
        ],
    )
    assert_rows_equal(
        ingest.ingest_route_network(spark, data_dir),
        [
            (1, True, "Alfa", 2, hashlib.sha256(b"\x00\xff").hexdigest(), 2, 1),
            (2, False, None, None, None, 1, 1),
            (3, True, None, 0, hashlib.sha256(b"").hexdigest(), 0, 0),
        ],
    )


def test_daily_traffic_is_weighted_by_days_in_month(spark, network):
    leap_year = [
        traffic("A", 2020, month, 466 if month == 2 else 100) for month in range(1, 13)
    ]
    zero_traffic = [traffic("B", 2021, month, 0) for month in range(1, 13)]
    summer_only = [
        traffic("C", 2021, month, 92 if month == 6 else 0) for month in SUMMER
    ]
    low_coverage = [
        traffic("D", 2021, month, 9, 50 if month == 8 else 99) for month in SUMMER
    ]
    data_dir = network(
        monthly_traffic=leap_year + zero_traffic + summer_only + low_coverage
    )
    assert_rows_equal(
        estimates.summer_daily_traffic(spark, data_dir),
        [
            ("A", 2020, 100.0, 129.0, 100 / 129),
            ("B", 2021, 0.0, 0.0, None),
            ("C", 2021, 30.0, None, None),
        ],
    )


def test_index_consistency_check_allows_difference_within_tolerance(spark, network):
    cases = [
        (0.05, 100, 100),
        (0.06, 100, 100),
        (math.nan, 4, 5),
        (1.0, 0, 5),
        (None, None, 5),
    ]
    index_rows = [
        index("A", 2022, month, *case) for month, case in enumerate(cases, start=1)
    ]
    issues_df = quality.index_consistency_check(
        spark, network(point_indices=index_rows)
    )
    assert_rows_equal(
        issues_df.select("month", "supplied", "recomputed", "issue"),
        [
            (2, 0.06, 0.0, "differs"),
            (3, None, 25.0, "no_index"),
            (4, 1.0, None, "no_volumes"),
        ],
    )


def test_exactly_twice_or_half_the_median_is_not_an_outlier(spark, network):
    yearly_mdt = {
        "A": (50, 90, 110, 200),
        "B": (49, 90, 110, 201),
        "C": (0, 1, 100, 900),
    }
    traffic_rows = [
        traffic(point_id, y, 7, mdt)
        for point_id in yearly_mdt
        for y, mdt in zip(YEARS, yearly_mdt[point_id])
    ]
    assert_rows_equal(
        quality.traffic_outliers(spark, network(monthly_traffic=traffic_rows)),
        [
            ("B", 2019, 7, 49, 100.0, 4, "low"),
            ("B", 2022, 7, 201, 100.0, 4, "high"),
        ],
    )


def test_label_collisions_are_detected_per_area_after_normalization(spark, network):
    entries = [
        ("b", "E10 BRUA", 10),
        ("Z", "brua", 10),
        ("C", "Brua", 20),
        ("C", "Brua", 20),
    ]
    data_dir = network(
        points=[
            point(n, *row[:2], "EV6", link_id=row[2]) for n, row in enumerate(entries)
        ],
        watchlist=[("b", None), ("Z", None), ("C", None)],
    )
    assert_rows_equal(
        quality.label_collisions(spark, data_dir),
        [
            *(("route", point_id, "Alfa", "Ev6 Brua", 2, "Z") for point_id in "bZ"),
            *(("watchlist", point_id, None, "Ev6 Brua", 2, "C") for point_id in "ZC"),
        ],
    )


def test_each_month_gets_first_matching_completeness_category(spark, network):
    data_dir = network(
        point_spans=[("C", datetime(2019, 4, 30, 23, 59))],
        monthly_traffic=[
            traffic("C", 2019, 1, 5),
            traffic("C", 2019, 2, 5, 50),
            traffic("C", 2019, 9, None),
        ],
    )
    assert_rows_equal(
        quality.route_data_completeness(spark, data_dir),
        [
            *((1, year, 2, 0, 0, 0, 24) for year in (2018, *YEARS)),
            (2, 2018, 1, 0, 0, 12, 0),
            (2, 2019, 1, 1, 2, 1, 8),
            *((2, year, 1, 0, 0, 0, 12) for year in YEARS[1:]),
        ],
    )


def test_fetch_at_new_year_midnight_finalizes_previous_year(spark, network):
    new_year = datetime(2022, 1, 1)
    just_before = new_year - timedelta(microseconds=1)
    data_dir = network(
        watchlist=[("C", None), ("D", None)],
        monthly_traffic=[
            traffic("A", 2021, 1, 5, 99, new_year),
            traffic("B", 2021, 1, 5, 99, just_before),
        ],
        point_indices=[
            index(point_id, 2021, 1, None, None, None, "WEEKEND") for point_id in "ABC"
        ],
    )
    plan_df = quality.refetch_plan(spark, data_dir)
    assert_rows_equal(
        plan_df.where("year = 2021").drop("year"),
        [
            ("traffic", "B", "provisional", just_before),
            ("traffic", "C", "missing", None),
            ("traffic", "D", "missing", None),
            ("index", "D", "missing", None),
        ],
    )
    assert_rows_equal(
        plan_df.where("year < 2020").groupBy("source").count(),
        [("traffic", 6), ("index", 3)],
    )


def test_index_traffic_mismatch_tolerates_ten_percentage_points(spark, network):
    cases = {
        "A": (2021, 100, 40.0),
        "B": (2021, 100, 39.9),
        "C": (2020, 100, 0.0),
        "D": (2021, 0, 0.0),
    }
    data_dir = network(
        monthly_traffic=[
            traffic(point_id, year, 7, mdt)
            for point_id, (year, mdt, _) in cases.items()
        ]
        + [traffic(point_id, 2022, 7, 150) for point_id in cases],
        point_indices=[
            index(point_id, 2022, 7, case[2], 1, 1) for point_id, case in cases.items()
        ],
    )
    mismatches_df = quality.index_traffic_mismatch(spark, data_dir)
    assert_rows_equal(mismatches_df, [("B", 2022, 7, 150, 100, 50.0, 39.9)])


def test_duplicate_register_entry_conflicts_only_if_name_or_route_differs(
    spark, network
):
    entries = [("BRUA", 10), ("brua", 10), ("Kaia", 10), ("Brua", 20), ("Brua", None)]
    points = [
        point(n, "A", name, link_id=link_id)
        for n, (name, link_id) in enumerate(entries)
    ]
    assert_rows_equal(
        quality.register_conflicts(spark, network(points=points)),
        [
            ("A", 2, "Kaia", 1, "Brua", 1),
            ("A", 3, "Brua", 2, "Brua", 1),
            ("A", 4, "Brua", None, "Brua", 1),
        ],
    )


def test_invalid_month_yields_null_dates(spark, network):
    dates_df = traffic_views.traffic_dates(
        spark, network(monthly_traffic=[traffic("A", 2022, 13, 5)])
    )
    assert_rows_equal(dates_df, [("A", None, None)])


def test_summary_date_uses_report_year(spark, network):
    summary_df = report.report_summary(spark, network(), Settings(report_year=2023))
    assert_rows_equal(summary_df, [(2, "5. september, 2023")])
