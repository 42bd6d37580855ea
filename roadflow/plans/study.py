"""Intermediate DataFrames shared by most queries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadflow.analysis import figures, register
from roadflow.analysis.series import index_measures, monthly_mdt
from roadflow.functions.periods import Calendar
from roadflow.operators.grid import Monthly, complete_months
from roadflow.operators.joins import make_broadcast_prefilter
from roadflow.settings import DEFAULT_SETTINGS, Settings
from roadflow.sources.inputs import InputReader
from roadflow.sources.schemas import INDEX_MEASURES, TRAFFIC_KEY


@dataclass(frozen=True)
class PointGroup:
    """A group of traffic counters published together: the route counters or the watchlist.

    Attributes:
        points: One row per ``point_id``, with its ``point_label`` and ``area``.
        fetches: Reads a raw table by name. The table may include counters outside the group.
        traffic_history: The months for which the group's traffic is published.
        index_history: The months for which the group's indices are published.
        min_coverage: The coverage threshold for traffic records.
    """

    points: DataFrame
    fetches: Callable[[str], DataFrame]
    traffic_history: Calendar
    index_history: Calendar
    min_coverage: float

    @cached_property
    def traffic(self) -> Monthly:
        """The latest ``mdt`` values, filtered by the coverage threshold."""
        latest_df = figures.get_latest_traffic(self.fetches("monthly_traffic"))
        covered_df = latest_df.where(figures.meets_min_coverage(self.min_coverage))
        return monthly_mdt(covered_df, self.traffic_history)

    @cached_property
    def indices(self) -> Monthly:
        """The latest all-day monthly indices."""
        latest_df = figures.monthly_indices(self.fetches("point_indices"))
        return index_measures(latest_df, self.index_history)

    def series(self, period_filter: Calendar | None = None) -> DataFrame:
        """Return each counter's ``mdt``, gap-filled over the years and months the group reported."""
        return complete_months(self.points, self.traffic, period_filter)

    def panel(self, period_filter: Calendar | None = None) -> DataFrame:
        """Return the traffic series joined with the monthly indices."""
        return complete_months(
            self.points, self.traffic, period_filter, beside=self.indices
        )


class Study:
    """Intermediate DataFrames for a given raw input directory and settings.

    The attributes are lazy query plans. A query reads only the tables, columns and years it
    needs, since filters on year and month are pushed down to the scans.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.inputs = InputReader(spark, data_dir)
        self.settings = settings

    @cached_property
    def register(self) -> DataFrame:
        """The cleaned register, deduplicated to one row per counter."""
        return register.clean_register(self.inputs["points"])

    @cached_property
    def all_points(self) -> DataFrame:
        """All counters, with an ``on_route`` flag."""
        return register.with_on_route(self.register, self.inputs["route_links"])

    @cached_property
    def route_members(self) -> DataFrame:
        """The route counters, with their assigned route and label."""
        tags = self.settings.route_name_tags
        return register.route_members(self.register, self.inputs["route_links"], tags)

    @cached_property
    def watchlist_members(self) -> DataFrame:
        """The registered watchlist counters, with their label and area."""
        tags = self.settings.watchlist_name_tags
        return register.watchlist_members(self.register, self.inputs["watchlist"], tags)

    @cached_property
    def assignments(self) -> DataFrame:
        """The ``point_id`` to ``route_id`` mapping for route counters."""
        return self.route_members.select("point_id", "route_id")

    @cached_property
    def traffic(self) -> DataFrame:
        """The latest traffic record per counter, year and month."""
        return figures.get_latest_traffic(self.inputs["monthly_traffic"])

    @cached_property
    def covered_traffic(self) -> DataFrame:
        """The latest traffic records, filtered by the coverage threshold."""
        return self.traffic.where(
            figures.meets_min_coverage(self.settings.min_coverage)
        )

    @cached_property
    def usable_traffic(self) -> DataFrame:
        """The latest traffic records, filtered by the coverage threshold and non-null ``mdt``."""
        return self.traffic.where(figures.is_usable(self.settings.min_coverage))

    @cached_property
    def usable_history(self) -> Monthly:
        """The usable ``mdt`` of all counters, limited to the route reporting years."""
        return monthly_mdt(self.usable_traffic, self.settings.traffic_history)

    @cached_property
    def indices(self) -> DataFrame:
        """The latest all-day monthly index record per counter, year and month."""
        return figures.monthly_indices(self.inputs["point_indices"])

    @cached_property
    def season_indices(self) -> DataFrame:
        """The summer indices of all counters, limited to the route reporting years."""
        return self.indices.where(self.settings.index_history.contains())

    @cached_property
    def route_indices(self) -> DataFrame:
        """The summer indices of the route counters, with ``route_id``."""
        return self.route_indices_of(self.assignments)

    @cached_property
    def route_roster(self) -> PointGroup:
        """The group of route counters, with the route name as ``area``."""
        return self.route_roster_of(self.route_members)

    @cached_property
    def watchlist_roster(self) -> PointGroup:
        """The group of watchlist counters, which has a shorter history than the route group."""
        filter_to_watchlist = make_broadcast_prefilter(
            self.inputs["watchlist"], "point_id"
        )
        years = self.settings.watchlist_years
        return PointGroup(
            points=self.watchlist_members,
            fetches=lambda table_name: filter_to_watchlist(self.inputs[table_name]),
            traffic_history=Calendar(years),
            index_history=Calendar(years, self.settings.season_months),
            min_coverage=self.settings.min_coverage,
        )

    def route_indices_of(self, members_df: DataFrame) -> DataFrame:
        """Build :attr:`route_indices` from the given route counters, e.g. a saved table."""
        joined_df = self.season_indices.join(
            members_df.select("point_id", "route_id"), "point_id"
        )
        return joined_df.select(*TRAFFIC_KEY, *INDEX_MEASURES, "route_id")

    def route_roster_of(self, members_df: DataFrame) -> PointGroup:
        """Build :attr:`route_roster` from the given route counters, e.g. a saved table."""
        return PointGroup(
            points=members_df.selectExpr(
                "point_id", "point_label", "route_name AS area", "route_id"
            ),
            fetches=lambda table_name: self.inputs[table_name],
            traffic_history=self.settings.traffic_history,
            index_history=self.settings.index_history,
            min_coverage=self.settings.min_coverage,
        )
