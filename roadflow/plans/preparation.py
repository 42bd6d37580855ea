"""Main pipeline that builds the ten prepared tables and three exports from the raw inputs."""

import logging
from collections.abc import Callable, Collection
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import comparisons, indices, register, seasons, series
from roadflow.analysis.statistics import compute_control_totals
from roadflow.functions.periods import Calendar
from roadflow.operators.execution import materialize, run_concurrently
from roadflow.operators.reshape import union_by_name
from roadflow.plans.study import Study
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources import storage
from roadflow.sources.prepared import EXPORT, TABLE, Output, PreparedFolder

_log = logging.getLogger(__name__)

NEEDED_INPUTS = (
    "points",
    "point_spans",
    "routes",
    "route_links",
    "monthly_traffic",
    "point_indices",
    "watchlist",
)


class _OutputBuilder:
    """Build each output, reading saved upstream tables instead of recomputing them."""

    def __init__(self, study: Study, folder: PreparedFolder) -> None:
        self.study = study
        self.settings = study.settings
        self.saved = folder.table
        self._panel_lock = Lock()

    def route_geometry(self) -> DataFrame:
        return self.study.inputs["routes"]

    def route_catalog(self) -> DataFrame:
        return register.route_catalog(self.study.inputs["routes"])

    def route_points(self) -> DataFrame:
        return register.route_points(
            self.study.route_members, self.study.inputs["point_spans"]
        )

    def watchlist_monthly_series(self) -> DataFrame:
        return series.build_watchlist_series_table(self.study.watchlist_roster.series())

    def route_monthly_series(self) -> DataFrame:
        roster = self.study.route_roster_of(self.saved("route_points"))
        return series.build_route_series_table(roster.series())

    def route_point_indices(self) -> DataFrame:
        return self.study.route_indices_of(self.saved("route_points"))

    def watchlist_comparison(self) -> DataFrame:
        panel = self._watchlist_panel.where(self.settings.compared_months.contains())
        return comparisons.compare_years(panel, self.settings.compared_years)

    def busiest_point_comparison(self) -> DataFrame:
        panel = self._route_panel(self.settings.compared_months)
        return comparisons.compare_busiest_points(panel, self.settings.compared_years)

    def route_index_table(self) -> DataFrame:
        point_indices = self.saved("route_point_indices")
        routes = self.saved("route_catalog")
        return indices.route_index_table(
            point_indices, routes, self.settings.season_months
        )

    def network_index_table(self) -> DataFrame:
        point_indices = self.saved("route_point_indices")
        return indices.network_index_table(point_indices, self.settings.season_months)

    def season_mdt_extract(self) -> DataFrame:
        return seasons.format_traffic_extract(
            self._route_series(self.settings.compared_seasons)
        )

    def season_sheet(self) -> DataFrame:
        summer = self.settings.report_season
        busiest_points = seasons.busiest(
            seasons.summarize(self._route_panel(summer)), summer.months
        )
        watchlist_points = seasons.summarize(
            self._watchlist_panel.where(summer.contains())
        )
        return seasons.format_sheet_export(
            seasons.build_sheet(busiest_points, watchlist_points, summer.months)
        )

    def route_index_export(self) -> DataFrame:
        return indices.route_index_export(self.saved("route_index_table"))

    def _route_series(self, calendar: Calendar) -> DataFrame:
        return series.series_from_table(self.saved("route_monthly_series"), calendar)

    def _route_panel(self, calendar: Calendar) -> DataFrame:
        # Two concurrently written outputs use the panel, so lock to materialize it only once.
        with self._panel_lock:
            return self._route_summers.where(calendar.contains())

    @cached_property
    def _route_summers(self) -> DataFrame:
        summers = self.settings.compared_seasons
        point_indices = series.index_measures(
            self.saved("route_point_indices"), summers
        )
        return materialize(
            series.with_indices(self._route_series(summers), point_indices)
        )

    @cached_property
    def _watchlist_panel(self) -> DataFrame:
        """Watchlist panel, materialized because two outputs need its indices, which are not saved."""
        summers = self.settings.compared_seasons
        traffic = series.series_from_table(
            self.saved("watchlist_monthly_series"), summers
        )
        point_indices = self.study.watchlist_roster.indices.within(summers)
        return materialize(series.with_indices(traffic, point_indices))


# Outputs depend only on earlier stages, so those within a stage are written concurrently.
_STAGES: tuple[dict[Output, Callable[[_OutputBuilder], DataFrame]], ...] = (
    {
        Output(TABLE, "route_geometry"): _OutputBuilder.route_geometry,
        Output(TABLE, "route_catalog"): _OutputBuilder.route_catalog,
        Output(TABLE, "route_points"): _OutputBuilder.route_points,
        Output(
            TABLE, "watchlist_monthly_series"
        ): _OutputBuilder.watchlist_monthly_series,
    },
    {
        Output(TABLE, "route_monthly_series"): _OutputBuilder.route_monthly_series,
        Output(TABLE, "route_point_indices"): _OutputBuilder.route_point_indices,
        Output(TABLE, "watchlist_comparison"): _OutputBuilder.watchlist_comparison,
    },
    {
        Output(
            TABLE, "busiest_point_comparison"
        ): _OutputBuilder.busiest_point_comparison,
        Output(TABLE, "route_index_table"): _OutputBuilder.route_index_table,
        Output(TABLE, "network_index_table"): _OutputBuilder.network_index_table,
        Output(EXPORT, "season_mdt_extract"): _OutputBuilder.season_mdt_extract,
        Output(EXPORT, "season_sheet"): _OutputBuilder.season_sheet,
    },
    {Output(EXPORT, "route_index_table"): _OutputBuilder.route_index_export},
)

OUTPUTS = tuple(output for stage in _STAGES for output in stage)


def prepare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    outputs: Collection[Output] = OUTPUTS,
) -> PreparedFolder:
    """Validate the inputs and rebuild ``outputs``, which must include their own dependencies."""
    study = Study(spark, data_dir, settings)
    study.inputs.check(NEEDED_INPUTS)
    folder = PreparedFolder.begin(spark, output_dir, data_dir, settings)
    _write_outputs(study, folder, outputs)
    return folder


def prepare_all_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all prepared tables and exports, and return control totals for each saved output."""
    folder = prepare(
        spark, data_dir, storage.resolve_output_dir(spark, output_dir), settings
    )
    return _summarize_saved_outputs(folder, reused=()).drop("reused")


def resume(spark: SparkSession, output_dir: str) -> DataFrame:
    """Resume an interrupted run with its original inputs and settings.

    Completed outputs are reused and partially written ones are overwritten. Returns control
    totals and a ``reused`` flag for each saved output.
    """
    folder = PreparedFolder.open(spark, output_dir)
    study = Study(spark, folder.input_dir, folder.settings)
    study.inputs.check(NEEDED_INPUTS)
    completed_outputs = set(filter(folder.is_finished, OUTPUTS))
    _write_outputs(study, folder, set(OUTPUTS) - completed_outputs)
    return _summarize_saved_outputs(folder, reused=completed_outputs)


def _write_outputs(
    study: Study, folder: PreparedFolder, outputs: Collection[Output]
) -> None:
    builder = _OutputBuilder(study, folder)

    def write_output(
        step: tuple[Output, Callable[[_OutputBuilder], DataFrame]],
    ) -> None:
        output, build_output = step
        folder.write(output, build_output(builder))
        _log.info("wrote %s", folder.location(output))

    for stage in _STAGES:
        run_concurrently(
            folder.spark,
            write_output,
            [step for step in stage.items() if step[0] in outputs],
        )


def _summarize_saved_outputs(
    folder: PreparedFolder, reused: Collection[Output]
) -> DataFrame:
    """Return control totals per output: ``n_rows``, plus ``mdt_sum`` if it has a traffic column."""

    def summarize_output(output: Output) -> DataFrame:
        return compute_control_totals(folder.read(output)).selectExpr(
            f"'{output.kind}' AS kind",
            f"'{output.name}' AS output_name",
            f"{output in reused} AS reused",
            "n_rows",
            "mdt_sum",
        )

    return union_by_name(run_concurrently(folder.spark, summarize_output, OUTPUTS))
