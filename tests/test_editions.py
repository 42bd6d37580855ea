"""Tests that publishing a yearly edition and pruning the fetch history are atomic."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from roadflow.analysis import figures
from roadflow.plans import editions, report
from roadflow.sources.generations import GenerationStore
from tests.comparing import assert_rows_equal, read_exported_csv
from tests.datasets import (
    LATER_FETCHED_AT,
    body,
    get_file_mtimes,
    traffic,
    build_worked_example,
    write_inputs,
)

CUT_OFF = datetime(2021, 10, 1)
MICROSECOND = timedelta(microseconds=1)


def stop(*_):
    raise InterruptedError("stopped for the test")


def test_edition_is_built_from_landed_files_and_unchanged_by_failed_publish(
    spark, tmp_path, monkeypatch
):
    entry = {"month": 7, "day_type": "ALL", "period": "month", "index_total_p": 20.0}
    volumes = {"base_volume": 100, "calculation_volume": 120}
    lines = [
        "point_id,year,month,mdt,coverage",
        "T1,2023,7,1200,100",
        "T1,2023,13,5,100",
    ]
    data_dir = write_inputs(
        tmp_path / "raw",
        **build_worked_example(),
        traffic_extracts=[
            (1, line_no, LATER_FETCHED_AT, line)
            for line_no, line in enumerate(lines, start=1)
        ],
        index_responses=[(1, "T1", 2023, LATER_FETCHED_AT, body(entry | volumes))]
        + [(2, "T2", 2023, LATER_FETCHED_AT, "<html>")] * 2,
    )
    totals_df = editions.publish_next_edition(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert_rows_equal(
        totals_df.where(
            "kind = 'quarantine' OR output_name = 'busiest_point_comparison'"
        ),
        [
            ("table", "busiest_point_comparison", 1, None, 20.0),
            ("quarantine", "traffic_extracts", 1, None, None),
            ("quarantine", "index_responses", 1, None, None),
        ],
    )
    store = GenerationStore(spark, tmp_path / "out")
    edition_dir = store.current()
    mtimes = get_file_mtimes(store.current())
    route_rows = read_exported_csv(
        Path(edition_dir, "prepared", "exports", "route_index_table")
    )
    assert ["Alfa", "2022 - 2023", "", "20.0", "", "20.0"] in route_rows

    monkeypatch.setattr(report, "write_report", stop)
    with pytest.raises(InterruptedError):
        editions.publish_next_edition(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert (store.current(), get_file_mtimes(edition_dir)) == (edition_dir, mtimes)


def test_pruning_retains_only_latest_and_as_of_cutoff_records(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        CUT_OFF - 2 * MICROSECOND,
        CUT_OFF - MICROSECOND,
        CUT_OFF,
        LATER_FETCHED_AT,
    ]
    fetches = [
        traffic("T1", 2021, 7, 10**n, None, fetched_at)
        for n, fetched_at in enumerate(timestamps)
    ]
    data_dir = write_inputs(tmp_path / "raw", monthly_traffic=fetches * 2)
    raw_mtimes = get_file_mtimes(data_dir)

    def read_stored_mdt(dir_name: str):
        df = spark.read.parquet(
            GenerationStore(spark, tmp_path / dir_name / "monthly_traffic").current()
        )
        return df.select("mdt")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(figures, "current_at", stop)
        editions.prune_fetch_history(
            spark, data_dir, str(tmp_path / "stopped"), [CUT_OFF]
        )
    assert read_stored_mdt("stopped").count() == 8

    summary_df = editions.prune_fetch_history(
        spark, data_dir, str(tmp_path / "out"), [CUT_OFF]
    )
    assert_rows_equal(summary_df, [("traffic", "T1", 2021, 8, 2, timestamps[1], 1010)])
    assert_rows_equal(read_stored_mdt("out"), [(10,), (1000,)])
    assert [path.name for path in tmp_path.glob("out/monthly_traffic/*")] == [
        "generation-2"
    ]
    assert get_file_mtimes(data_dir) == raw_mtimes


def test_retrying_interrupted_pruning_is_idempotent_and_reports_superseded_generations(
    spark, tmp_path, monkeypatch, caplog
):
    fetches = [
        traffic("T1", 2021, 7, n, None, CUT_OFF + n * MICROSECOND) for n in range(-2, 2)
    ]
    data_dir = write_inputs(tmp_path / "raw", monthly_traffic=fetches)
    output_dir = tmp_path / "out"

    def list_generations() -> list[str]:
        return sorted(path.name[-1] for path in output_dir.glob("monthly_traffic/*"))

    def prune_and_count(data_dir: str, cutoffs: list[datetime]) -> int:
        return (
            editions.prune_fetch_history(spark, data_dir, str(output_dir), cutoffs)
            .first()
            .n_kept
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(figures, "current_at", stop)
        prune_and_count(data_dir, [CUT_OFF])
    assert editions.superseded_histories(spark, output_dir) == []
    assert (prune_and_count(data_dir, [CUT_OFF]), list_generations()) == (2, ["1", "2"])
    mtimes = get_file_mtimes(output_dir)
    assert (prune_and_count(data_dir, [CUT_OFF]), get_file_mtimes(output_dir)) == (
        2,
        mtimes,
    )
    superseded = [
        f"{output_dir}/{name}/generation-1"
        for name in ("monthly_traffic", "point_indices")
    ]
    assert (
        editions.superseded_histories(spark, output_dir) == superseded
        and superseded[0] in caplog.text
    )

    assert (prune_and_count(data_dir, []), list_generations()) == (1, ["1", "2", "4"])
    fetches[0] = traffic("T1", 2021, 8, 1)
    assert (
        prune_and_count(write_inputs(tmp_path / "changed", monthly_traffic=fetches), [])
        == 2
    )


def test_merged_tables_are_not_partitioned_by_year(
    spark, example_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(editions.preparation, "prepare", stop)
    with pytest.raises(InterruptedError):
        editions.publish_next_edition(spark, example_dir, output_dir=str(tmp_path))
    for name in ("monthly_traffic", "point_indices"):
        (table_dir,) = tmp_path.glob(f"*/inputs/{name}.parquet")
        assert list(table_dir.glob("*.parquet")) and not list(table_dir.glob("year=*"))


def test_full_history_is_written_in_input_order(spark, tmp_path, monkeypatch):
    years = [2022, 2019, 2021, 2019, 2022]
    fetches = [
        traffic("T1", year, month, 5) for month, year in enumerate(years, start=1)
    ]
    data_dir = write_inputs(tmp_path / "raw", monthly_traffic=fetches)
    monkeypatch.setattr(figures, "current_at", stop)
    with pytest.raises(InterruptedError):
        editions.prune_fetch_history(spark, data_dir, str(tmp_path))
    history_df = spark.read.parquet(
        GenerationStore(spark, tmp_path / "monthly_traffic").current()
    )
    assert [row.year for row in history_df.collect()] == years
