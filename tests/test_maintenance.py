"""Tests for merge idempotency and table recovery after interrupted writes."""

from datetime import datetime

import pytest
from pyspark.sql.functions import raise_error

from roadflow.plans import maintenance
from roadflow.sources import merging, storage
from roadflow.sources.schemas import schema
from roadflow.sources.tables import (
    YEAR_PARTITION_COLUMNS,
    load_table,
    overwrite_year_partition,
    save_table,
)
from tests.comparing import assert_rows_equal, rows_of
from tests.datasets import (
    JSON_INJECTION_BODIES,
    FETCHED_AT,
    LATER_FETCHED_AT,
    body,
    get_file_mtimes,
    make_df,
    index,
    traffic,
    build_worked_example,
    write_inputs,
)


@pytest.mark.parametrize(
    "job", [maintenance.monthly_traffic_upsert, maintenance.point_index_upsert]
)
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    first, second = (rows_of(job(spark, awkward_dir, str(tmp_path))) for _ in range(2))
    assert_rows_equal([row[:-1] for row in second], [row[:-1] for row in first])
    assert len({row[-1] for row in first}) > 1
    assert {row[-1] for row in second} <= {"kept", False}


def test_newer_response_replaces_all_rows_for_point_and_year(spark, tmp_path):
    table = merging.get_index_table(spark, str(tmp_path))
    initial_rows = [
        index(point_id, 2022, month, 1.0, 1, 1)
        for point_id in "ABCD"
        for month in (6, 7)
    ]
    table.start_with(make_df(spark, "point_indices", initial_rows))
    entry = {"month": 7, "day_type": "ALL", "period": "month"}
    merging.merge_responses(
        table,
        make_df(
            spark,
            "index_responses",
            [
                (1, "A", 2022, LATER_FETCHED_AT, body(entry | {"base_volume": 2})),
                (
                    2,
                    "A",
                    2022,
                    LATER_FETCHED_AT,
                    body(entry | {"base_volume": 3}, entry | {"base_volume": 4}),
                ),
                (3, "B", 2022, LATER_FETCHED_AT, body()),
                (4, "C", 2022, FETCHED_AT, body()),
                (5, "D", 2022, LATER_FETCHED_AT, None),
                *(
                    (n, "D", 2022, LATER_FETCHED_AT, text)
                    for n, text in enumerate(JSON_INJECTION_BODIES, start=6)
                ),
            ],
        ),
    )
    assert_rows_equal(
        table.read().select("point_id", "month", "base_volume"),
        [
            ("A", 7, 4),
            ("C", 6, 1),
            ("C", 7, 1),
            ("D", 6, 1),
            ("D", 7, 1),
        ],
    )


def test_revisions_are_idempotent_and_preserve_published_snapshot(
    spark, awkward_dir, tmp_path
):
    first = rows_of(
        maintenance.route_index_revisions(spark, awkward_dir, output_dir=str(tmp_path))
    )
    snapshot_mtimes = get_file_mtimes(tmp_path / "route_index_editions" / "snapshots")
    second = maintenance.route_index_revisions(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_rows_equal(second, first)
    assert (
        get_file_mtimes(tmp_path / "route_index_editions" / "snapshots")
        == snapshot_mtimes
    )


def test_refresh_can_empty_year_partition_without_modifying_others(spark, tmp_path):
    def refresh(name, traffic_rows):
        data_dir = write_inputs(
            tmp_path / name,
            **build_worked_example() | {"monthly_traffic": traffic_rows}
        )
        df = maintenance.refresh_one_year(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
        return df.select("year", "mdt")

    published = [
        traffic("T1", year, 7, 100, 100, datetime(2022, 9, 1)) for year in (2021, 2022)
    ]
    assert_rows_equal(refresh("first", published), [(2021, 100), (2022, 100)])
    prior_year_mtimes = get_file_mtimes(
        tmp_path / "out" / "route_traffic" / "year=2021"
    )

    corrections = [
        traffic("T1", 2021, 7, 200),
        traffic("T1", 2022, 7, 200, coverage=10),
    ]
    assert_rows_equal(refresh("second", published + corrections), [(2021, 100)])
    assert (
        get_file_mtimes(tmp_path / "out" / "route_traffic" / "year=2021")
        == prior_year_mtimes
    )


def test_failed_write_or_swap_preserves_existing_partition(
    spark, tmp_path, monkeypatch
):
    published = [(2021, 1), (2022, 2)]
    path = str(tmp_path / "table")
    table_schema = save_table(
        make_df(spark, "year int, n int", published), path, YEAR_PARTITION_COLUMNS
    ).schema
    new_df = make_df(spark, table_schema, [(2022, 3)])
    with pytest.raises(Exception, match="lost"):
        overwrite_year_partition(
            new_df.withColumn("n", raise_error("lost").cast("int")), path, 2022
        )
    assert_rows_equal(load_table(spark, path, table_schema), published)

    def rename_unless_staged(spark, location, new_location, rename=storage.rename):
        if "_staged-" in location:
            raise OSError("refused for the test")
        rename(spark, location, new_location)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="refused"):
        patch.setattr(storage, "rename", rename_unless_staged)
        overwrite_year_partition(new_df, path, 2022)
    assert_rows_equal(load_table(spark, path, table_schema), published)
    assert_rows_equal(
        overwrite_year_partition(new_df, path, 2022), [(2021, 1), (2022, 3)]
    )
