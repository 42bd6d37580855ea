"""Seasonal road-traffic analytics on Spark."""

import argparse
import inspect
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from roadflow.plans import preparation, report
from roadflow.plans.registry import all_queries
from roadflow.plans.study import Study
from roadflow.session import build_session
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.inputs import InputError, InputReader
from roadflow.sources.schemas import INPUT_SCHEMAS
from roadflow.sources.tables import save_output
from roadflow.streaming import busiest, indices, intake, traffic
from roadflow.streaming.running import FILES_PER_BATCH, read_landed

# Stream name -> (start function, source tables, whether it needs the route points).
_STREAMS = {
    "traffic": (traffic.follow_route_traffic, ["monthly_traffic"], True),
    "index": (indices.follow_route_index, ["point_indices"], True),
    "busiest": (
        busiest.follow_busiest_points,
        ["monthly_traffic", "point_indices"],
        True,
    ),
    "responses": (intake.follow_responses, ["index_responses"], False),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadflow").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InputError as error:
        print(f"roadflow: {error}", file=sys.stderr)
        return 1
    return 0


def _run_prepare(arguments: argparse.Namespace) -> None:
    """Save the prepared tables and publish the exports."""
    _show(
        preparation.prepare_all_tables(
            build_session(),
            arguments.data_dir,
            arguments.settings,
            arguments.output_dir,
        )
    )


def _run_resume(arguments: argparse.Namespace) -> None:
    """Finish a preparation that was stopped."""
    _show(preparation.resume(build_session(), arguments.output_dir))


def _run_report(arguments: argparse.Namespace) -> None:
    """Write the report's tables from a prepared folder."""
    _show(
        report.build_report(
            build_session(),
            arguments.prepared_dir,
            arguments.output_dir,
            arguments.report_date,
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    """Run one query on the raw inputs and show its first rows."""
    query = all_queries()[arguments.query]
    query_params = inspect.signature(query).parameters
    if arguments.position is not None and "position" not in query_params:
        raise InputError(f"{arguments.query} has no sections to pick with --position")

    spark = build_session()
    inputs = InputReader(spark, arguments.data_dir)
    inputs.check(name for name in INPUT_SCHEMAS if name in inputs)
    options = {
        name: value for name, value in vars(arguments).items() if name in query_params
    }
    if arguments.settings is DEFAULT_SETTINGS:
        # No settings file was given, so use the query's own default settings.
        options.pop("settings", None)
    result = query(spark, **options)
    if arguments.output_dir and "output_dir" not in query_params:
        result = save_output(result, arguments.output_dir, arguments.query)
    _show(result)


def _run_list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        print(f"{name:30}{re.sub(':func:|`', '', summary)}")


def _run_stream(arguments: argparse.Namespace) -> None:
    """Bring a stream's tables up to date with the files that have landed."""
    spark = build_session()
    start_stream, tables, needs_routes = _STREAMS[arguments.stream]
    input_streams = [
        read_landed(spark, arguments.landing_dir, table, arguments.files_per_batch)
        for table in tables
    ]
    options = {"job_dir": arguments.job_dir, "interval": arguments.interval}
    if needs_routes:
        study = Study(
            spark, arguments.data_dir or arguments.landing_dir, arguments.settings
        )
        options |= {"members": study.route_members, "settings": arguments.settings}
    start_stream(*input_streams, **options).awaitTermination()


def _show(df: DataFrame) -> None:
    df.show(truncate=40)


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_date_argument(parser: argparse.ArgumentParser) -> None:
    help_text = "the date of the report as YYYY-MM-DD; default: today"
    parser.add_argument(
        "--date",
        dest="report_date",
        type=date.fromisoformat,
        default=date.today(),
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, with_settings: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if with_settings:
            subparser.add_argument(
                "--settings",
                type=_load_settings,
                default=DEFAULT_SETTINGS,
                help="a JSON file",
            )
        return subparser

    prepare_parser = add_command("prepare", _run_prepare, with_settings=True)
    prepare_parser.add_argument("data_dir", help="folder of raw inputs")
    prepare_parser.add_argument("output_dir", help="folder for the tables and exports")

    add_command("resume", _run_resume).add_argument(
        "output_dir", help="folder of the stopped preparation"
    )

    report_parser = add_command("report", _run_report)
    report_parser.add_argument("prepared_dir", help="folder of a finished preparation")
    report_parser.add_argument("output_dir", help="folder for the report's tables")
    _add_date_argument(report_parser)

    run_parser = add_command("run", _run, with_settings=True)
    run_parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="see 'list'"
    )
    run_parser.add_argument("data_dir", help="folder of raw inputs")
    run_parser.add_argument("--output-dir", help="folder to save the result in")
    _add_date_argument(run_parser)
    run_parser.add_argument(
        "--position", type=int, help="only the report section with this number"
    )

    add_command("list", _run_list)

    stream_parser = add_command("stream", _run_stream, with_settings=True)
    stream_parser.add_argument("stream", choices=_STREAMS)
    stream_parser.add_argument(
        "landing_dir", help="folder with a subfolder of Parquet files per table"
    )
    stream_parser.add_argument(
        "job_dir", help="folder for the stream's progress and tables"
    )
    stream_parser.add_argument(
        "--data-dir", help="folder of points and route_links; default: landing_dir"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser
