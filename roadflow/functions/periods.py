"""Calendar helpers and the period labels used in publications."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    get,
    last_day,
    lit,
    make_date,
    try_make_timestamp_ntz,
    when,
)

ALL_MONTHS = tuple(range(1, 13))

# Norwegian month names, hardcoded so that output does not depend on the system locale.
MONTH_NAMES = (
    "januar",
    "februar",
    "mars",
    "april",
    "mai",
    "juni",
    "juli",
    "august",
    "september",
    "oktober",
    "november",
    "desember",
)

# Charts map every month to this placeholder year so that different years share one axis.
OVERLAY_YEAR = 2000

# SQL expression for a sequential month number that is continuous across year boundaries.
MONTH_NUMBER = "(year * 12 + month - 1)"


@dataclass(frozen=True)
class Calendar:
    """The Cartesian product of the given years and months."""

    years: tuple[int, ...]
    months: tuple[int, ...] = ALL_MONTHS

    def contains(self) -> Column:
        """Return a ``year`` and ``month`` predicate that can be pushed down to Parquet scans."""
        years, months = (
            ", ".join(map(str, values)) for values in (self.years, self.months)
        )
        return expr(
            f"year IN ({years}) AND month IN ({months})"
            if years and months
            else "false"
        )

    def month_numbers(self) -> list[int]:
        """Return the calendar's months as sorted :data:`MONTH_NUMBER` values."""
        return sorted(
            year * 12 + month - 1 for year in self.years for month in self.months
        )

    def __and__(self, other: "Calendar") -> "Calendar":
        return Calendar(
            tuple(year for year in self.years if year in other.years),
            tuple(month for month in self.months if month in other.months),
        )


def year_of(column: str) -> Column:
    """Extract the year from a :data:`MONTH_NUMBER` column."""
    return expr(f"int({column} DIV 12)")


def month_of(column: str) -> Column:
    """Extract the month (1 to 12) from a :data:`MONTH_NUMBER` column."""
    return expr(f"{column} % 12 + 1")


def month_start(year: Column | str, month: Column | str) -> Column:
    """Return the first day of the month, or null if the month is invalid."""
    midnight = [lit(0)] * 3
    return try_make_timestamp_ntz(year, month, lit(1), *midnight).cast("date")


def overlay_date(month: Column | str) -> Column:
    """Return the first day of the month in :data:`OVERLAY_YEAR`, or null if it is invalid."""
    month = col(month) if isinstance(month, str) else month
    return when(month.between(1, 12), make_date(lit(OVERLAY_YEAR), month, lit(1)))


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Return the number of days in the month, accounting for leap years."""
    return dayofmonth(last_day(month_start(year, month)))


def month_name(month: int, short: bool = False) -> str:
    """Return the Norwegian month name: ``'juni'``, or ``'jun'`` if ``short``."""
    name = MONTH_NAMES[month - 1]
    return name[:3] if short else name


def month_label(month: Column, short: bool = False) -> Column:
    """Map a month column to its :func:`month_name`, or null if the month is invalid."""
    names = ", ".join(f"'{month_name(m, short)}'" for m in ALL_MONTHS)
    return get(expr(f"array({names})"), month - 1)


def season_name(months: Sequence[int], short: bool = False) -> str:
    """Format a month range: ``'juni - august'``, or ``'jun-aug'`` if ``short``."""
    separator = "-" if short else " - "
    return month_name(months[0], short) + separator + month_name(months[-1], short)


def index_period() -> Column:
    """Label the two years an index compares: ``'2021 - 2022'`` when ``year`` is 2022."""
    return expr("concat(year - 1, ' - ', year) AS index_period")


def date_stamp(day: Column) -> Column:
    """A date in running text: ``'5. september, 2022'``."""
    return concat(
        dayofmonth(day).cast("string"),
        lit(". "),
        month_label(F.month(day)),
        lit(", "),
        F.year(day).cast("string"),
    )
