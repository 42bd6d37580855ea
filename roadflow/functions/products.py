"""Compound integer ratios, with rounding that matches exact arithmetic."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    call_function,
    coalesce,
    floor,
    lit,
    pmod,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

# Within this relative distance of a rounding tie, use exact arithmetic instead of doubles.
_TIE_TOLERANCE = 1e-12
# Beyond this many tenths of a percent, a double has no reliable first decimal.
_MAX_TENTHS = 1e11

_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
# A limb multiplied by any 64-bit integer fits in decimal(38, 0).
_LIMB_BASE = 10**18


def compounded_ratio(
    numerators: Sequence[Column], denominators: Sequence[Column]
) -> Column:
    """Multiply the ratios in the given order; return null if any denominator is 0."""
    return reduce(mul, map(try_divide, numerators, denominators))


def rounded_compound_change(
    numerators: Sequence[Column], denominators: Sequence[Column]
) -> Column:
    """Return :func:`compounded_ratio` as a percent change, rounded half to even to one decimal.

    Near a tie, floating-point error can flip the rounding, so the exact products are compared.
    """
    ratio = compounded_ratio(numerators, denominators)
    tenths = 1000 * (ratio - 1)
    floored = floor(tenths)
    # At the midpoint between ``floored`` and ``floored + 1``, the ratio is tie_numerator / 2000.
    tie_numerator = 2001 + 2 * floored
    exact_sign = signum(tie_numerator) * _compare_products(
        [lit(2000), *numerators], [tie_numerator, *denominators]
    )
    tie_offset = tenths - floored - 0.5
    direction = when(
        F.abs(tie_offset) < _TIE_TOLERANCE * (1000 + F.abs(tenths)), exact_sign
    ).otherwise(tie_offset)
    increment = when(direction == 0, pmod(floored, lit(2))).otherwise(
        (direction > 0).cast("long")
    )
    return when(F.abs(tenths) < _MAX_TENTHS, floored + increment).otherwise(tenths) / 10


def _compare_products(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Compare the absolute products of equal-length lists without overflow; return -1, 0 or 1."""
    limb_diffs = zip_with(
        _product_limbs(left), _product_limbs(right), lambda x, y: x - y
    )
    most_significant_diff = try_element_at(array_remove(limb_diffs, 0), lit(-1))
    return signum(coalesce(most_significant_diff, lit(0)))


def _product_limbs(factors: Sequence[Column]) -> Column:
    """Return the absolute product as limbs in base :data:`_LIMB_BASE`, least significant first."""

    def multiply(limbs: Column, factor: Column) -> Column:
        def multiply_limb(acc: Column, limb: Column) -> Column:
            total = limb * F.abs(factor.cast(_INTEGER_DECIMAL_TYPE)) + acc["carry"]
            return _carry_state(
                array_append(acc["digits"], (total % _LIMB_BASE).cast("long")),
                call_function("div", total, lit(_LIMB_BASE)),
            )

        return aggregate(limbs, _carry_state(array(), lit(0)), multiply_limb)["digits"]

    initial_limbs = _carry_state(lit([1] + [0] * len(factors)), lit(0))["digits"]
    return aggregate(array(*factors), initial_limbs, multiply)


def _carry_state(limbs: Column, carry: Column) -> Column:
    return struct(limbs, carry).cast("struct<digits: array<long>, carry: long>")
