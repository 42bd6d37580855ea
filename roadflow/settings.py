"""Configuration for one edition of the summer traffic study."""

from dataclasses import dataclass
from datetime import date, datetime

from roadflow.functions.periods import ALL_MONTHS, Calendar


@dataclass(frozen=True)
class Settings:
    """Years, months, thresholds and name patterns. Defaults match the 2022 edition.

    Every history runs from its first year through ``report_year``, so the next edition is
    ``Settings(report_year=2023)``.

    Attributes:
        report_year: The year to report on and compare with the previous year.
        first_traffic_year: First year of the route counters' monthly traffic.
        first_index_year: First year of the route counters' indices.
        first_watchlist_year: First year of the watchlist counters' traffic and indices.
        season_months: The months that make up the summer.
        focus_month: The season month used to compare individual counters.
        min_coverage: Measurement coverage, in percent, that a month must exceed to be included.
        route_name_tags: Substrings removed from route counter names, in this order.
        watchlist_name_tags: Substrings removed from watchlist counter names.
    """

    report_year: int = 2022
    first_traffic_year: int = 2018
    first_index_year: int = 2019
    first_watchlist_year: int = 2020
    season_months: tuple[int, ...] = (6, 7, 8)
    focus_month: int = 7
    min_coverage: float = 50.0
    # Road numbers in the registry's place names are redundant, as labels already include the road.
    route_name_tags: tuple[str, ...] = ("E10 ", " (Fv27)", " (Fv51)", "Fv82 ")
    watchlist_name_tags: tuple[str, ...] = (" E69",)

    def __post_init__(self) -> None:
        months = list(self.season_months)
        if not months or months != [month for month in ALL_MONTHS if month in months]:
            raise ValueError(
                f"season_months must be ascending months from 1 to 12, not {months}"
            )
        if self.focus_month not in months:
            raise ValueError(
                f"focus_month {self.focus_month} is outside the season {months}"
            )
        latest_start_year = max(
            self.first_traffic_year, self.first_index_year, self.first_watchlist_year
        )
        if latest_start_year > self.report_year:
            raise ValueError(
                f"a history starts in {latest_start_year}, after report_year {self.report_year}"
            )

    @classmethod
    def from_dict(cls, values: dict) -> "Settings":
        """Build settings from parsed JSON, using defaults for omitted fields."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )

    @property
    def traffic_years(self) -> tuple[int, ...]:
        """The years of the route counters' monthly traffic."""
        return self._years_from(self.first_traffic_year)

    @property
    def index_years(self) -> tuple[int, ...]:
        """The years of the route counters' indices."""
        return self._years_from(self.first_index_year)

    @property
    def watchlist_years(self) -> tuple[int, ...]:
        """The years of the watchlist counters' traffic and indices."""
        return self._years_from(self.first_watchlist_year)

    @property
    def compared_years(self) -> tuple[int, ...]:
        """The previous year and the report year, in that order."""
        return self._years_from(self.report_year - 1)

    @property
    def traffic_history(self) -> Calendar:
        """All months of every year in ``traffic_years``."""
        return Calendar(self.traffic_years)

    @property
    def index_history(self) -> Calendar:
        """The season months of every year in ``index_years``."""
        return Calendar(self.index_years, self.season_months)

    @property
    def report_season(self) -> Calendar:
        """The season months of the report year."""
        return Calendar((self.report_year,), self.season_months)

    @property
    def report_month(self) -> Calendar:
        """The focus month of the report year."""
        return Calendar((self.report_year,), (self.focus_month,))

    @property
    def compared_seasons(self) -> Calendar:
        """The season months of both compared years."""
        return Calendar(self.compared_years, self.season_months)

    @property
    def compared_months(self) -> Calendar:
        """The focus month of both compared years."""
        return Calendar(self.compared_years, (self.focus_month,))

    @property
    def published_at(self) -> datetime:
        """The data cutoff: an edition uses records fetched before 1 October of the report year."""
        return datetime(self.report_year, 10, 1)

    @property
    def edition_date(self) -> date:
        """The edition date, fixed at 5 September of the report year even for later rebuilds."""
        return date(self.report_year, 9, 5)

    def _years_from(self, start_year: int) -> tuple[int, ...]:
        return tuple(range(start_year, self.report_year + 1))


DEFAULT_SETTINGS = Settings()
