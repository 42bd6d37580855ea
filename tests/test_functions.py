"""Tests for column expressions and settings validation."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from roadflow import Settings
from roadflow.functions import formats, measures, periods, products, text
from roadflow.operators.ordering import with_position
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


def assert_column_mapping(spark, data_type: str, transform, expected: dict) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", transform(col("value"))).collect()) == expected


def test_title_case_uses_word_boundaries_and_preserves_whitespace(spark):
    assert_column_mapping(
        spark,
        "string",
        text.title_case,
        {
            "NORD-ØST (FV27)": "Nord-Øst (Fv27)",
            " bru  v/kaia\nSØR ": " Bru  V/Kaia\nSør ",
            "ÅSEN": "Åsen",
            "is LIA": "Is Lia",
            "": "",
            None: None,
        },
    )


def test_title_case_output_uses_binary_comparison(spark):
    unicode_variants_df = make_df(spark, "name string", [("Å",), ("Å",)])
    assert unicode_variants_df.select(text.title_case("name")).distinct().count() == 2


def test_strip_tags_is_literal_case_sensitive_and_single_pass_per_tag(spark):
    assert_column_mapping(
        spark,
        "string",
        lambda name: text.strip_tags(name, Settings().route_name_tags),
        {
            "E10 Åsen (Fv27) E10 Sør": "Åsen Sør",
            "e10 Åsen Fv27": "e10 Åsen Fv27",
            "EE10 10 Åsen": "E10 Åsen",
            None: None,
        },
    )


def test_road_is_extracted_only_from_start_of_string(spark):
    assert_column_mapping(
        spark,
        "string",
        text.road_of,
        {
            "EV10 S1D1 m5": "Ev10",
            "fv82": "Fv82",
            "RV7X": "Rv7",
            "iI5": "Ii5",
            " EV10": None,
            "ØV10": None,
            "ukjent": None,
            "10": None,
            "": None,
            None: None,
        },
    )


def test_point_label_renders_nulls_as_na(spark):
    assert_column_mapping(
        spark, "string", lambda part: text.point_label(part, part), {None: "NA NA"}
    )


def test_parse_road_position_returns_all_nulls_for_invalid_input(spark):
    nulls = [None] * 3
    assert_column_mapping(
        spark,
        "string",
        lambda value: array(*text.parse_road_position(value).values()),
        {
            "EV10 S12D1 m305": [12, 1, 305],
            "ev10 s01d2 M0 KD1 m27": [1, 2, 0],
            "EV10 S1D1 m" + "9" * 18: [1, 1, 10**18 - 1],
            "EV10 S1D1 m" + "1" * 19: nulls,
            "EV10  S1D1 m5": nulls,
            "EV10": nulls,
            None: nulls,
        },
    )


def test_sort_key_follows_norwegian_collation(spark):
    names = [
        "A B",
        "A-B",
        "A1",
        "ab",
        "Ab",
        "Zeta",
        "Ærlig",
        "Øst",
        "Ås",
        "Aasen",
        None,
    ]
    routes_df = make_df(spark, "name string", [(name,) for name in reversed(names)])
    ranked_df = with_position(routes_df, [text.norwegian_sort_key("name")])
    assert_rows_equal(
        ranked_df, [(name, position) for position, name in enumerate(names, start=1)]
    )


def test_format_index_rounds_half_to_even(spark):
    assert_column_mapping(
        spark,
        "double",
        formats.format_index,
        {
            0.25: "0.2",
            0.35: "0.4",
            0.15: "0.2",
            -2.45: "-2.4",
            -0.04: "-0.0",
            0.0: "0.0",
            12345.0: "12345.0",
            None: None,
        },
    )


def test_mdt_and_length_are_formatted_as_integers(spark):
    assert_column_mapping(
        spark,
        "bigint",
        formats.format_mdt,
        {
            950: "950",
            12480: "12 480",
            1234567: "1 234 567",
            -1: "-1",
            None: None,
        },
    )
    assert_column_mapping(
        spark, "double", formats.format_length, {2.5: "2", 3.5: "4", 1234.4: "1234"}
    )


def test_dates_are_formatted_in_norwegian(spark):
    assert_column_mapping(
        spark,
        "date",
        periods.date_stamp,
        {
            date(2022, 9, 5): "5. september, 2022",
            date(2023, 12, 31): "31. desember, 2023",
        },
    )


def test_volume_index_preserves_exact_rounding_ties(spark):
    volumes = [(2000, 2127), (400, 401), (2000, 2007), (100, 0), (0, 5)]
    df = make_df(spark, "base_volume bigint, calculation_volume bigint", volumes)
    index_col = measures.round_index(measures.volume_index())
    rounded = [value for (value,) in df.select(index_col).collect()]
    assert rounded == [6.4, 0.2, 0.4, -100.0, None]


def test_pooled_index_skips_nulls_and_strict_mean_propagates_them(spark):
    df = make_df(
        spark,
        "kind string, base_volume bigint, calculation_volume bigint",
        [
            ("one-sided", 100, None),
            ("one-sided", None, 150),
            ("no calculation", 100, None),
            ("no base", None, 5),
            ("zero base", 0, 5),
        ],
    )
    assert_rows_equal(
        df.groupBy("kind").agg(
            measures.pooled_index(), measures.strict_mean("base_volume")
        ),
        [
            ("one-sided", 50.0, None),
            ("no calculation", -100.0, 100.0),
            ("no base", None, None),
            ("zero base", None, 0.0),
        ],
    )


def test_converts_nan_to_null(spark):
    df = make_df(spark, "value double", [(math.nan,), (1.0,)])
    assert_rows_equal(df.select(measures.nan_to_null("value")), [(None,), (1.0,)])


@pytest.mark.parametrize(
    "choices",
    [
        {"season_months": []},
        {"season_months": [7, 6]},
        {"season_months": [7, 13]},
        {"focus_month": 5},
        {"report_year": 2017},
    ],
)
def test_rejects_invalid_settings(choices):
    with pytest.raises(ValueError):
        Settings.from_dict(choices)


def test_compound_change_rounding_matches_exact_arithmetic(spark):
    rng, rows = random.Random(1), []
    for _ in range(600):
        a, b, c = (rng.randrange(2**62, 2**63 - 1) for _ in range(3))
        tie_numerator = 2 * rng.randrange(-500, 3000) + 1
        offset = rng.choice([-1, 0, 0, 1, -(2**55)])
        rows.append(
            (a + offset, b, c, tie_numerator, b, c, 2000, a * rng.choice([1, 1, -1]))
        )
    df = make_df(spark, ", ".join(f"n{i} long" for i in range(8)), rows)
    columns = [col(name) for name in df.columns]
    change_col = products.rounded_compound_change(columns[:4], columns[4:])
    assert_rows_equal(
        df.withColumn("change", change_col),
        [
            (
                *row,
                round(1000 * (Fraction(math.prod(row[:4]), math.prod(row[4:])) - 1))
                / 10,
            )
            for row in rows
        ],
    )
