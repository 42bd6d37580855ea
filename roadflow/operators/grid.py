"""Reshape monthly tables into dense arrays, or into grids with explicit rows for missing months."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from roadflow.functions.periods import MONTH_NUMBER, Calendar
from roadflow.operators.execution import materialize


@dataclass(frozen=True)
class Monthly:
    """A table with at most one row per member and month, scoped to a calendar.

    Attributes:
        table: The key, ``year``, ``month`` and numeric measures.
        key: The column that identifies a member.
        calendar: The months in scope.
    """

    table: DataFrame
    key: str
    calendar: Calendar

    @property
    def rows(self) -> DataFrame:
        """The rows within the calendar."""
        return self.table.where(self.calendar.contains())

    @property
    def measures(self) -> list[str]:
        """The names of the measure columns."""
        return [
            name
            for name in self.table.columns
            if name not in (self.key, "year", "month")
        ]

    def where(self, condition: str) -> "Monthly":
        """Filter the rows by a SQL condition, keeping the same calendar."""
        return Monthly(self.table.where(condition), self.key, self.calendar)

    def within(self, period: Calendar | None) -> "Monthly":
        """Intersect the calendar with ``period``, if given, keeping the same table."""
        return (
            self
            if period is None
            else Monthly(self.table, self.key, self.calendar & period)
        )

    def per_member(self) -> GroupedData:
        """Add ``month_number`` and group by member. Group size is bounded by the calendar.

        A member's few rows are scattered across partitions, so map-side aggregation would combine
        nothing and only widen each row. The rows are therefore repartitioned before aggregation.
        """
        numbered = self.rows.selectExpr("*", f"{MONTH_NUMBER} AS month_number")
        return numbered.repartition(self.key).groupBy(self.key)

    def as_arrays(self, *extra_aggregates: str) -> DataFrame:
        """Return one row per member, with each measure as an array in calendar order."""
        month_numbers = self.calendar.month_numbers()

        def build_array_sql(measure: str) -> str:
            elements = [
                f"max({measure}) FILTER (WHERE month_number = {n})"
                for n in month_numbers
            ]
            data_type = self.table.schema[measure].dataType.simpleString()
            return f"array({', '.join(elements)})::ARRAY<{data_type}> AS {measure}"

        aggregates = [*map(build_array_sql, self.measures), *extra_aggregates]
        return self.per_member().agg(*map(expr, aggregates))


def complete_months(
    members: DataFrame,
    monthly: Monthly,
    period: Calendar | None = None,
    beside: Monthly | None = None,
) -> DataFrame:
    """Build a dense grid of all members by the years and the months in which any member has data.

    Returns the members' columns, ``year``, ``month`` and the measures, which are null where data
    is missing. If no member has any data, each keeps one row with a null year and month.

    Args:
        members: One row per key. Data for other keys is ignored.
        monthly: The data that determines the grid's years and months.
        period: Build only this part of the grid. The result is equivalent to filtering the full
            grid, but data outside the period is read only if the period lacks a whole year or
            month, since that may still be reported elsewhere.
        beside: Additional measures that do not affect the grid's years and months.

    Each member's months are packed into one row before the join and the grid is exploded from
    that row, so neither the gaps nor the members' columns are shuffled once per month. The packed
    rows are materialised, which makes the result cheap to reuse.
    """
    selected = monthly.within(period)
    sources = [selected] if beside is None else [selected, beside.within(period)]
    packed = members.join(
        selected.as_arrays(*_month_bitmask_exprs(selected.calendar)),
        monthly.key,
        "left",
    )
    if beside is not None:
        packed = packed.join(sources[1].as_arrays(), monthly.key, "left")
    packed = materialize(packed)

    reported = _decode_month_bitmasks(packed, selected.calendar)
    if reported != selected.calendar and selected.calendar != monthly.calendar:
        member_rows = monthly.rows.join(packed, monthly.key, "semi")
        masks = member_rows.selectExpr(*_month_bitmask_exprs(monthly.calendar))
        reported = selected.calendar & _decode_month_bitmasks(masks, monthly.calendar)

    generator = "inline_outer" if period is None else "inline"
    grid = packed.selectExpr("*", f"{generator}({_cells(reported, sources)})")
    return grid.selectExpr(
        *members.columns,
        "year",
        "month",
        *[
            f"get({measure}, _places[{source_index}]) AS {measure}"
            for source_index, source in enumerate(sources)
            for measure in source.measures
        ],
    )


def _month_bitmask_exprs(calendar: Calendar) -> list[str]:
    """Build one SQL bitmask aggregate per year, with a bit set for each month that has a row."""
    return [
        f"bit_or(shiftleft(1, month)) FILTER (WHERE year = {year}) AS _reported_{year}"
        for year in calendar.years
    ]


def _decode_month_bitmasks(masks: DataFrame, calendar: Calendar) -> Calendar:
    """Return the years and months set in any row's :func:`_month_bitmask_exprs` columns."""
    merge_sql = ", ".join(
        f"coalesce(bit_or(_reported_{year}), 0)" for year in calendar.years
    )
    (year_masks,) = masks.agg(expr(f"array({merge_sql})")).first()
    return Calendar(
        tuple(year for year, mask in zip(calendar.years, year_masks) if mask),
        tuple(
            month
            for month in calendar.months
            if any(mask >> month & 1 for mask in year_masks)
        ),
    )


def _cells(calendar: Calendar, sources: list[Monthly]) -> str:
    """Build a SQL array of the calendar's months, each with its index into every source's arrays."""
    index_maps = [
        {n: index for index, n in enumerate(s.calendar.month_numbers())}
        for s in sources
    ]
    cells = [
        f"({n // 12}, {n % 12 + 1}, array({', '.join(str(index_map.get(n, -1)) for index_map in index_maps)}))"
        for n in calendar.month_numbers()
    ]
    return f"array({', '.join(cells)})::ARRAY<STRUCT<year INT, month INT, _places ARRAY<INT>>>"
