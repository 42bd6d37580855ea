"""End-to-end tests for the preparation and report pipelines and their CLI."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadflow import Settings
from roadflow.cli import main
from roadflow.plans import preparation, report
from roadflow.sources.inputs import InputError
from roadflow.sources.prepared import TABLE, Output, PreparedFolder
from tests.comparing import assert_rows_equal, read_exported_csv, rows_of
from tests.datasets import get_file_mtimes, build_worked_example, write_inputs

EXPECTED_FULL_RUN_OUTPUTS = [
    ("table", "route_geometry", 3, None),
    ("table", "route_catalog", 3, None),
    ("table", "route_points", 5, None),
    ("table", "route_monthly_series", 30, 8801),
    ("table", "route_point_indices", 10, None),
    ("table", "busiest_point_comparison", 3, None),
    ("table", "route_index_table", 3, None),
    ("table", "network_index_table", 2, None),
    ("table", "watchlist_monthly_series", 2, 25),
    ("table", "watchlist_comparison", 1, None),
    ("export", "season_mdt_extract", 30, 8801),
    ("export", "route_index_table", 3, None),
    ("export", "season_sheet", 7, 3638),
]


@pytest.fixture(scope="module")
def two_month_run(spark, tmp_path_factory) -> Path:
    """Run preparation with a two-month season, empty the raw inputs and return the output path."""
    run_dir = tmp_path_factory.mktemp("run")
    data_dir = write_inputs(run_dir / "raw", **build_worked_example())
    settings_path = run_dir / "settings.json"
    settings_path.write_text(json.dumps({"season_months": [6, 7]}))
    assert (
        main(
            [
                "prepare",
                data_dir,
                str(run_dir / "prepared"),
                "--settings",
                str(settings_path),
            ]
        )
        == 0
    )
    write_inputs(run_dir / "raw")
    return run_dir / "prepared"


def test_resume_completes_interrupted_run_without_reusing_stale_or_partial_outputs(
    spark, example_dir, two_month_run, tmp_path, monkeypatch
):
    output_dir = shutil.copytree(two_month_run, tmp_path / "prepared")
    original_write = PreparedFolder.write

    def interrupt_write(folder, output, df):
        if output.name != "route_monthly_series":
            return original_write(folder, output, df)
        df.limit(3).write.mode("overwrite").parquet(folder.location(output))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PreparedFolder, "write", interrupt_write)
        preparation.prepare(spark, example_dir, output_dir)
    completed_mtimes = get_file_mtimes(output_dir / "tables" / "route_points")

    resumed_df = preparation.resume(spark, output_dir)
    assert_rows_equal(resumed_df.drop("reused"), EXPECTED_FULL_RUN_OUTPUTS)
    assert {name for _, name, reused, *_ in rows_of(resumed_df) if reused} == {
        "route_geometry",
        "route_catalog",
        "route_points",
        "route_point_indices",
        "watchlist_monthly_series",
        "watchlist_comparison",
    }
    assert get_file_mtimes(output_dir / "tables" / "route_points") == completed_mtimes

    all_mtimes = get_file_mtimes(output_dir)
    assert main(["resume", str(output_dir)]) == 0
    assert get_file_mtimes(output_dir) == all_mtimes


def test_prepare_writes_nothing_on_input_schema_mismatch(spark, tmp_path, capsys):
    data_dir = write_inputs(tmp_path / "raw", **build_worked_example())
    pq.write_table(
        pa.table({"point_id": [1], "area": ["Nord"]}), f"{data_dir}/watchlist.parquet"
    )
    assert main(["prepare", data_dir, str(tmp_path / "out")]) == 1
    assert "watchlist: column point_id is bigint, not string" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_geometry_is_saved_byte_for_byte(spark, two_month_run):
    folder = PreparedFolder.open(spark, two_month_run)
    assert folder.settings == Settings(season_months=(6, 7))
    assert_rows_equal(folder.table("route_geometry"), build_worked_example()["routes"])


def test_report_depends_only_on_prepared_tables(spark, two_month_run, tmp_path):
    assert (
        main(["report", str(two_month_run), str(tmp_path), "--date", "2023-08-01"]) == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report_summary")), [(3, "1. august, 2023")]
    )
    assert read_exported_csv(tmp_path / "indices_network.csv")[0][1:] == [
        "juni",
        "juli",
        "juni - juli",
    ]

    outline_df = report.build_report(spark, two_month_run, tmp_path)
    assert_rows_equal(
        outline_df,
        [
            (1, 1, "Alfa", 3, 6, 2),
            (2, 2, "Beta", 2, 2, 1),
            (3, 3, "Gamma", 0, 0, 0),
        ],
    )
    ((_, updated),) = rows_of(spark.read.parquet(str(tmp_path / "report_summary")))
    assert updated.endswith(str(date.today().year))


def test_report_error_lists_missing_tables(spark, example_dir, tmp_path):
    with pytest.raises(InputError, match="holds no prepared tables"):
        report.build_report(spark, tmp_path / "prepared", tmp_path / "report")
    catalog = Output(TABLE, "route_catalog")
    preparation.prepare(spark, example_dir, tmp_path / "prepared", outputs=[catalog])
    with pytest.raises(
        InputError, match="lacks table route_points, table route_monthly_series"
    ):
        report.build_report(spark, tmp_path / "prepared", tmp_path / "report")
    assert not (tmp_path / "report").exists()


def test_cli_runs_listed_query_and_saves_result(spark, example_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "observed_series" in capsys.readouterr().out
    options = ["--position", "2", "--output-dir", str(tmp_path)]
    assert main(["run", "observed_series", example_dir, *options]) == 0
    saved_df = spark.read.parquet(str(tmp_path / "observed_series"))
    assert_rows_equal(saved_df.select("point_id", "mdt"), [("T3", 500), ("T4", 700)])
    assert main(["run", "route_catalog", example_dir, *options]) == 1
