"""Check query results on the worked example against hand-computed values."""

import shutil
from datetime import date

from roadflow import Settings
from roadflow.plans import (
    catalog,
    comparisons,
    indices,
    quality,
    report,
    seasons,
    series,
)
from tests.comparing import assert_rows_equal, read_exported_csv, rows_of
from tests.datasets import traffic, build_worked_example, write_inputs


def test_route_points_keeps_first_record_and_link_and_cleans_names_after_casing(
    spark, example_dir
):
    points_df = catalog.route_points(spark, example_dir)
    assert_rows_equal(
        points_df.select("point_id", "route_name", "point_label"),
        [
            ("T1", "Alfa", "Ev10 Åsen"),
            ("T2", "Alfa", "Fv27 Nord-Øst"),
            ("T6", "Alfa", "Ev10 Stille"),
            ("T3", "Beta", "Fv82 Øya"),
            ("T4", "Beta", "Fv82 Brua"),
        ],
    )


def test_watchlist_drops_unknown_ids(spark, example_dir):
    assert_rows_equal(
        catalog.watchlist_points(spark, example_dir), [("T5", "Ev69 Kapp", "Nord")]
    )


def test_overview_preserves_register_order_and_excludes_unmonitored_routes(
    spark, example_dir
):
    assert_rows_equal(
        report.route_overview(spark, example_dir),
        [
            (1, "Alfa", "Nordland, Innlandet", "Ev10, Fv27", 58.4, "58", 3),
            (2, "Beta", "Nordland", "Fv82", 12.5, "12", 2),
        ],
    )


def test_series_includes_only_months_with_sufficient_coverage(spark, example_dir):
    rows = series.route_monthly_series(spark, example_dir).collect()
    assert len(rows) == 5 * 2 * 3
    assert {row.month_date for row in rows} == {
        date(2000, month, 1) for month in (6, 7, 8)
    }
    assert sum(row.mdt is not None for row in rows) == 8


def test_route_index_is_ratio_of_sums_and_exported_by_route_name(
    spark, example_dir, tmp_path
):
    assert_rows_equal(
        indices.route_index_table(spark, example_dir, output_dir=str(tmp_path)),
        [
            (1, "Alfa", "2020 - 2021", None, -10.0, None, -10.0),
            (1, "Alfa", "2021 - 2022", 0.1, 40.0, -5.0, 4.625),
            (2, "Beta", "2021 - 2022", None, 50.0, None, 50.0),
        ],
    )
    header, *rows = read_exported_csv(tmp_path / "route_index_table.csv")
    assert header == ["route_name", "index_period", "juni", "juli", "august", "summer"]
    assert rows[-1] == ["Beta", "2021 - 2022", "", "50.0", "", "50.0"]


def test_network_index_aggregates_volumes_not_route_indices(spark, example_dir):
    assert_rows_equal(
        indices.network_index_table(spark, example_dir),
        [
            ("2020 - 2021", None, -10.0, None, -10.0),
            ("2021 - 2022", 0.1, 100 * 260 / 600, -5.0, 100 * 211 / 2600),
        ],
    )


def test_pinned_points_includes_busiest_ties_and_pins_without_index(spark, example_dir):
    points_df = comparisons.pinned_points(spark, example_dir)
    assert_rows_equal(
        points_df.select("point_id", "mdt", "calculation_volume", "pinned"),
        [
            ("T1", 1000, 110, False),
            ("T2", 1000, 450, False),
            ("T3", 500, 250, False),
            ("T4", 700, None, True),
        ],
    )


def test_busiest_point_season_requires_three_indices_and_ranks_missing_mdt_last(
    spark, example_dir
):
    assert_rows_equal(
        seasons.busiest_point_season(spark, example_dir), [("Alfa", "T1", 2701 / 3, 3)]
    )


def test_season_sheet_is_exported_in_order(spark, example_dir, tmp_path, as_if_large):
    seasons.season_sheet(spark, example_dir, output_dir=str(tmp_path))
    assert read_exported_csv(tmp_path / "season_sheet.csv") == [
        ["area_type", "area", "point_label", "months", "mdt", "index"],
        ["Nasjonal turistveg", "Alfa", "Ev10 Åsen", "jun", "800", "0.2"],
        ["Nasjonal turistveg", "Alfa", "Ev10 Åsen", "jul", "1000", "10.0"],
        ["Nasjonal turistveg", "Alfa", "Ev10 Åsen", "aug", "901", "-10.0"],
        ["Nasjonal turistveg", "Alfa", "Ev10 Åsen", "jun-aug", "900", "-3.9"],
        ["Annen ferieveg", "Nord", "Ev69 Kapp", "jun", "10", "20.0"],
        ["Annen ferieveg", "Nord", "Ev69 Kapp", "jul", "15", "0.0"],
        ["Annen ferieveg", "Nord", "Ev69 Kapp", "jun-aug", "12", "5.0"],
    ]


def test_publication_tables_are_exported_with_display_headers(
    spark, example_dir, tmp_path
):
    report.publication_tables(spark, example_dir, output_dir=str(tmp_path))
    assert read_exported_csv(tmp_path / "indices_network.csv") == [
        ["Periode", "juni", "juli", "august", "juni - august"],
        ["2020 - 2021", "", "-10.0", "", "-10.0"],
        ["2021 - 2022", "0.1", "43.3", "-5.0", "8.1"],
    ]
    assert read_exported_csv(tmp_path / "indices_routes.csv")[0][:2] == [
        "Navn",
        "Periode",
    ]
    measures = [
        "MDT juli 2021",
        "Endring 2020-2021 (%)",
        "MDT juli 2022",
        "Endring 2021-2022 (%)",
    ]
    assert read_exported_csv(tmp_path / "comparison_routes.csv")[:2] == [
        ["Nasjonal turistveg", "Veg, sted", *measures],
        ["Alfa", "Ev10 Åsen", "900", "-10.0", "1 000", "10.0"],
    ]
    assert read_exported_csv(tmp_path / "comparison_watchlist.csv")[0] == [
        "Veg, sted",
        "Område",
        *measures,
    ]


def test_position_selects_single_report_section(spark, example_dir):
    caption = "Endring i trafikkmengde (%) på Nasjonal turistveg Beta."
    assert_rows_equal(
        report.route_index_slice(spark, example_dir, position=2),
        [(2, 2, "2021 - 2022", caption, None, "50.0", None, "50.0")],
    )
    for query in (report.route_seasonal_profile, series.monthly_series_wide):
        point_ids_df = query(spark, example_dir, position=2).select("point_id")
        assert set(rows_of(point_ids_df)) == {("T3",), ("T4",)}


def test_distinguishes_duplicate_series_closures_and_gaps(spark, tmp_path):
    monthly_mdt = [0, 0, None, 0, 40, 50, 60, 50, 40, 30, 20, 0]
    traffic_rows = [
        traffic(point_id, 2021 + n // 12, n % 12 + 1, mdt)
        for point_id, mdt_values in {
            "T1": monthly_mdt * 2,
            "T2": monthly_mdt * 2,
            "T3": monthly_mdt + monthly_mdt[:-1],
        }.items()
        for n, mdt in enumerate(mdt_values)
    ]
    data_dir = write_inputs(
        tmp_path, **build_worked_example() | {"monthly_traffic": traffic_rows}
    )
    assert_rows_equal(
        quality.duplicate_series_points(spark, data_dir),
        [("T1", 14, 2, "T1"), ("T2", 14, 2, "T1")],
    )

    def get_intervals(query):
        return (
            query(spark, data_dir)
            .where("point_id = 'T3'")
            .select("first_month", "n_months")
        )

    assert_rows_equal(
        get_intervals(quality.road_closures),
        [
            (date(2021, 1, 1), 2),
            (date(2021, 4, 1), 1),
            (date(2021, 12, 1), 3),
            (date(2022, 4, 1), 1),
        ],
    )
    assert_rows_equal(
        get_intervals(quality.series_gaps),
        [
            (date(2018, 1, 1), 36),
            (date(2021, 3, 1), 1),
            (date(2022, 3, 1), 1),
            (date(2022, 12, 1), 1),
        ],
    )


def test_query_requires_only_tables_it_reads(spark, example_dir, tmp_path):
    for table in ("points", "watchlist", "monthly_traffic"):
        shutil.copy(f"{example_dir}/{table}.parquet", tmp_path)
    assert series.watchlist_monthly_series(spark, str(tmp_path)).count() == 2


def test_custom_settings_override_report_defaults(spark, example_dir):
    prior_year_df = comparisons.busiest_point_comparison(
        spark, example_dir, Settings(report_year=2021)
    )
    assert prior_year_df.columns[3:] == [
        "mdt_2020",
        "index_2020",
        "mdt_2021",
        "index_2021",
    ]
    assert_rows_equal(
        prior_year_df, [("Alfa", "T1", "Ev10 Åsen", None, None, 900, -10.0)]
    )

    lenient_settings = Settings(
        season_months=(6, 7), min_coverage=49.5, route_name_tags=("-Øst",)
    )
    assert_rows_equal(
        seasons.busiest_season_totals(spark, example_dir, lenient_settings),
        [("Alfa", "T2", "Fv27 Nord (Fv27)", "jun-jul", 1500, 16.7)],
    )
