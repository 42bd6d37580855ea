"""Tests for CSV/JSON I/O, schema validation, table writes and shared storage."""

import math
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from roadflow.plans.ingest import load_point_register
from roadflow.plans.preparation import prepare
from roadflow.sources import storage
from roadflow.sources.inputs import InputError, InputReader, watchlist_from_pairs
from roadflow.sources.schemas import INPUT_SCHEMAS
from roadflow.sources.tables import YEAR_PARTITION_COLUMNS, save_table
from roadflow.sources.text_files import read_csv, read_json, write_csv, write_json
from tests.comparing import assert_rows_equal
from tests.datasets import make_df, build_worked_example, write_inputs, write_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\r",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    "a,b",
    "NA",
    "null",
    "\\N",
    "#",
    "\x00",
    "﻿",
    "007",
    "æøå😀",
]


@pytest.mark.parametrize(
    "write, read", [(write_csv, read_csv), (write_json, read_json)]
)
@given(st.lists(st.none() | st.text(' ,"\\\n\raø#', max_size=6), min_size=40))
@example(EDGE_CASE_STRINGS)
@example([])
def test_text_formats_round_trip(spark, tmp_path_factory, write, read, texts):
    # This timestamp falls in a daylight saving gap in the session time zone.
    dst_gap_ts = datetime(2022, 3, 13, 2, 30, 0, 123456)
    doubles = [0.1 + 0.2, math.nan, -math.inf, 1e-300, None]
    rows = [
        (text, 2**62 + n, doubles[n % 5], dst_gap_ts, text)
        for n, text in enumerate(texts)
    ]
    df = make_df(
        spark, "a string, n bigint, x double, at timestamp_ntz, b string", rows
    )
    path = tmp_path_factory.mktemp("text") / "table"
    write(df, path)
    assert_rows_equal(read(spark, path, df.schema), rows)


@pytest.mark.parametrize("start, line_end", [("", "\n"), ("", "\r\n"), ("﻿", "\r\n")])
def test_csv_reader_handles_bom_and_line_endings(spark, tmp_path, start, line_end):
    lines = ["point_id,area", 'T1,"Nord, indre"', "T2,", "T3,Sør", ""]
    (tmp_path / "watchlist.csv").write_bytes((start + line_end.join(lines)).encode())
    expected = [("T1", "Nord, indre"), ("T2", None), ("T3", "Sør")]
    assert_rows_equal(InputReader(spark, tmp_path)["watchlist"], expected)


def test_rejects_register_file_with_missing_column(spark, tmp_path):
    columns = INPUT_SCHEMAS["points"].names
    (tmp_path / "points.csv").mkdir()
    (tmp_path / "points.csv" / "a.csv").write_text(
        ",".join(columns) + "\n1,T1,,,,,,,,,,\n"
    )
    (tmp_path / "points.csv" / "b.csv").write_text(
        ",".join(columns[:-1]) + "\n2,T2,,,,,,,,,\n"
    )
    (tmp_path / "point_spans.json").write_text('{"point_id": "T1"}\n')
    with pytest.raises(Exception, match="CSV header"):
        InputReader(spark, tmp_path)["points"].collect()

    (tmp_path / "points.csv" / "a.csv").write_text(",".join(columns[:-1]) + "\n")
    with pytest.raises(
        InputError, match="points: column road_link_position is missing"
    ):
        load_point_register(spark, str(tmp_path))


def test_schema_validation_reports_all_errors_and_allows_extra_columns(spark, tmp_path):
    write_inputs(tmp_path)
    pq.write_table(
        pa.table({"route_id": ["1"], "geometry": [b""]}), tmp_path / "routes.parquet"
    )
    pq.write_table(
        pa.table({"point_id": ["T1"], "by": ["me"]}), tmp_path / "point_pins.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        InputReader(spark, tmp_path).check(INPUT_SCHEMAS)
    assert str(exc_info.value).endswith(
        ": routes: column route_id is string, not bigint; routes: column route_name is missing"
    )
    with pytest.raises(InputError, match="points: table is missing"):
        InputReader(spark, tmp_path / "elsewhere").check(["points"])


@pytest.mark.parametrize(
    "table, lacking",
    [
        ("monthly_traffic", []),
        ("monthly_traffic", ["point_id", "month", "mdt", "coverage", "fetched_at"]),
        ("routes", ["geometry"]),
    ],
)
def test_requires_all_columns_in_every_parquet_file(spark, tmp_path, table, lacking):
    table_dir = tmp_path / f"{table}.parquet"
    write_rows(table_dir / "a.parquet", table, [*build_worked_example()[table], {}])
    write_rows(table_dir / "b.parquet", table, [{}])
    pq.write_table(
        pq.read_table(table_dir / "a.parquet").drop_columns(lacking),
        table_dir / "c.parquet",
    )
    if lacking:
        errors = "; ".join(
            f"{table}: column {name} is missing in c.parquet" for name in lacking
        )
        with pytest.raises(InputError, match=f"{tmp_path}: {errors}$"):
            InputReader(spark, tmp_path).check([table])
    else:
        InputReader(spark, tmp_path).check([table])


@pytest.mark.parametrize(
    "column, other_type",
    [
        ("coverage", pa.string()),
        ("mdt", pa.float64()),
        ("year", pa.int64()),
        ("month", pa.string()),
    ],
)
def test_rejects_type_mismatch_in_later_parquet_file(
    spark, tmp_path, column, other_type
):
    table_dir = tmp_path / "monthly_traffic.parquet"
    write_rows(
        table_dir / "a.parquet",
        "monthly_traffic",
        build_worked_example()["monthly_traffic"],
    )
    table = pq.read_table(table_dir / "a.parquet")
    cast_table = table.drop_columns(column).append_column(
        column, table[column].cast(other_type)
    )
    pq.write_table(cast_table, table_dir / "b.parquet")
    with pytest.raises(
        InputError, match=f"monthly_traffic: column {column} is .* in b.parquet$"
    ):
        InputReader(spark, tmp_path).check(["monthly_traffic"])


def test_json_validation_allows_all_null_field_but_rejects_missing_field(
    spark, tmp_path
):
    for name, rows in build_worked_example().items():
        if name != "monthly_traffic":
            write_rows(tmp_path / f"{name}.parquet", name, rows)
    traffic_df = make_df(spark, "monthly_traffic", [("T1", 2022, 7, 5, None, None)])
    for valid_df in (traffic_df, traffic_df.limit(0)):
        write_json(valid_df, tmp_path / "monthly_traffic.json")
        InputReader(spark, tmp_path).check(["monthly_traffic"])

    write_json(traffic_df.drop("coverage"), tmp_path / "monthly_traffic.json")
    with pytest.raises(
        InputError, match=": monthly_traffic: column coverage is missing$"
    ):
        prepare(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_watchlist_from_pairs_deduplicates_by_point_id(spark):
    pairs = [("T1", "Nord"), ("T2", None), ("T1", "Sør")]
    assert_rows_equal(watchlist_from_pairs(spark, pairs), [("T1", "Sør"), ("T2", None)])
    assert_rows_equal(watchlist_from_pairs(spark, []), [])


def test_save_table_overwrites_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, with_conf
):
    with_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    save_table(
        make_df(spark, "year int, n int", [(2020, 1), (2021, 2)]),
        tmp_path / "t",
        YEAR_PARTITION_COLUMNS,
    )
    new_rows = [(2021, 3), (None, 4)]
    assert_rows_equal(
        save_table(
            make_df(spark, "year int, n int", new_rows),
            tmp_path / "t",
            YEAR_PARTITION_COLUMNS,
        ),
        new_rows,
    )


def mock_session_without_shared_dir(master: str) -> MagicMock:
    spark = MagicMock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_default_output_dirs_are_unique_and_under_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    first = storage.resolve_output_dir(spark, None)
    second = storage.resolve_output_dir(spark, None)
    assert first != second and first.startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_session_without_shared_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(
        storage.get_shared_dir(mock_session_without_shared_dir("local[2]"))
    ).is_dir()
