"""Traffic arithmetic, and the null rules that go with each measure.

An aggregate's ``where`` is a SQL condition that picks the rows which it counts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr, try_divide


def nan_to_null(name: str) -> Column:
    """Treat NaN as missing. Left alone it would compare above every number."""
    return expr(f"nanvl({name}, NULL)")


def volume_sum(volume: str, where: str = "true") -> Column:
    """Aggregate: the sum of a volume, skipping nulls; 0 if nothing is left."""
    return expr(_sum_sql(volume, where))


def volume_sums() -> list[Column]:
    """Aggregates: both volumes under their own names. Each skips its nulls on its own."""
    return [
        volume_sum(name).alias(name) for name in ("base_volume", "calculation_volume")
    ]


def pooled_index(where: str = "true") -> Column:
    """Aggregate: the change in percent from last year's volume; null if that was 0.

    It comes from a ratio of sums, never a mean of ratios, so busy counters weigh more. The sums
    are whole numbers and are divided once, so partitioning cannot change the result.
    """
    return _percent_change_from_base(
        _sum_sql("calculation_volume", where), _sum_sql("base_volume", where)
    )


def volume_index() -> Column:
    """The change in percent between a row's two volumes; null if the base is 0."""
    return _percent_change_from_base("calculation_volume", "base_volume")


def volume_ratio() -> Column:
    """A row's ``calculation_volume`` over its ``base_volume``; null if the base is 0."""
    return try_divide("calculation_volume", "base_volume")


def percent_change(ratio: Column) -> Column:
    """A ratio as an index: 1.05 is a change of 5 percent."""
    return (ratio - 1) * 100


def round_index(index: Column | str) -> Column:
    """One decimal, with ties in the decimal value going to even: 0.25 is 0.2, 0.35 is 0.4."""
    return bround(index, 1)


def round_mdt(mdt: Column | str) -> Column:
    """Whole vehicles, with ties going to even."""
    return bround(mdt).cast("bigint")


def strict_mean(name: str) -> Column:
    """Aggregate: the plain mean, or null if any value is missing."""
    return expr(f"CASE WHEN count({name}) = count(*) THEN avg({name}) END")


def stable_sum(value: str) -> Column:
    """Aggregate: a sum of moderate doubles that does not depend on the order of the rows."""
    return expr(f"sum(({value})::DECIMAL(28, 18))::DOUBLE")


def _sum_sql(volume: str, where: str) -> str:
    return f"coalesce(sum({volume}) FILTER (WHERE {where}), 0)"


def _percent_change_from_base(calculation: str, base: str) -> Column:
    """Dividing last keeps an exact tie such as 6.35, which ``(1.0635 - 1) * 100`` misses."""
    return expr(f"try_divide(100 * (double({calculation}) - {base}), {base})")
