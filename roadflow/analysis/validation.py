"""Data quality rules for raw inputs. They apply to every raw row, including duplicates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from roadflow.analysis.figures import (
    ALL_DAYS,
    SINGLE_MONTH,
    WEEKDAYS,
    WEEKENDS,
    YEAR_TO_DATE,
)
from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import lookup_join, with_group_totals


@dataclass(frozen=True)
class TableValidation:
    """A raw table, its rows enriched for validation, and each rule's violation condition."""

    raw: DataFrame
    with_context: DataFrame
    rules: dict[str, Column]

    def offences(self) -> DataFrame:
        """Return each raw row once for every ``rule`` it violates."""
        violated_rules = array(
            *[when(is_violated, rule) for rule, is_violated in self.rules.items()]
        )
        exploded = self.with_context.select(
            explode(violated_rules).alias("rule"), *self.raw.columns
        )
        return exploded.where("rule IS NOT NULL")

    def tally(self, violations: DataFrame) -> DataFrame:
        """Return ``n_rows`` and ``n_bad`` per ``rule``, including rules with no violations."""
        counts = [
            struct(
                lit(rule).alias("rule"), count_if(col("rule") == rule).alias("n_bad")
            )
            for rule in self.rules
        ]
        n_rows = self.raw.agg(count("*")).scalar()
        return (
            violations.agg(array(*counts).alias("counts"))
            .select(inline("counts"))
            .select("rule", n_rows.alias("n_rows"), "n_bad")
        )


def inspect_points(points: DataFrame) -> TableValidation:
    """Check that each point is unique and has a link and a name."""
    with_first_order = with_group_totals(
        points, ["point_id"], F.min("source_order").alias("first_order")
    )
    return TableValidation(
        points,
        with_first_order,
        {
            "repeat": col("source_order") != col("first_order"),
            "no_link": col("link_id").isNull(),
            "no_name": _violates(col("name") != ""),
        },
    )


def inspect_route_links(route_links: DataFrame, routes: DataFrame) -> TableValidation:
    """Check that each link references a known route and matches that route's name."""
    route_lookup = routes.select("route_id", struct("route_name").alias("known"))
    is_unknown = col("known").isNull()
    return TableValidation(
        route_links,
        lookup_join(route_links, route_lookup, ["route_id"]),
        {
            "unknown_route": is_unknown,
            "name_mismatch": ~is_unknown
            & ~col("route_name").eqNullSafe(col("known.route_name")),
        },
    )


def inspect_traffic(fetches: DataFrame, points: DataFrame) -> TableValidation:
    """Check that each traffic row has a known point, 0-100 coverage and a non-negative ``mdt``."""
    return TableValidation(
        fetches,
        _with_unknown_point(fetches, points),
        {
            "unknown_point": col("unknown_point"),
            "bad_coverage": _violates(col("coverage").between(0, 100)),
            "bad_mdt": _violates(col("mdt") >= 0),
        },
    )


def inspect_indices(fetches: DataFrame, points: DataFrame) -> TableValidation:
    """Check that each index has a known point, day type and period, and both volumes or neither."""
    is_valid_day_type = col("day_type").isin(ALL_DAYS, WEEKDAYS, WEEKENDS)
    return TableValidation(
        fetches,
        _with_unknown_point(fetches, points),
        {
            "unknown_point": col("unknown_point"),
            "one_sided": col("base_volume").isNull()
            != col("calculation_volume").isNull(),
            "bad_slice": _violates(
                is_valid_day_type & col("period").isin(SINGLE_MONTH, YEAR_TO_DATE)
            ),
        },
    )


def inspect_watchlist(watchlist: DataFrame, points: DataFrame) -> TableValidation:
    """Check that each watchlist point exists in ``points``."""
    rules = {"unknown_point": col("unknown_point")}
    return TableValidation(watchlist, _with_unknown_point(watchlist, points), rules)


def _violates(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def _with_unknown_point(df: DataFrame, points: DataFrame) -> DataFrame:
    """Flag rows whose ``point_id`` is not in ``points``.

    The rows are joined to the unknown IDs rather than the full points table. Those are usually few
    enough to broadcast, which avoids shuffling the raw rows.
    """
    referenced_ids, registered_ids = (
        table.select("point_id").distinct() for table in (df, points)
    )
    # An anti join would be pushed below ``distinct`` and sort the ID of every raw row.
    joined = referenced_ids.join(
        registered_ids.withColumn("registered", lit(True)), "point_id", "left"
    )
    unknown_ids = materialize_sized(
        joined.where("registered IS NULL").select("point_id")
    )
    return lookup_join(
        df, unknown_ids.withColumn("unknown_point", lit(True)), ["point_id"]
    )
