"""Locale-independent number formatting for publications. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, format_number, signum, translate

from roadflow.functions.measures import round_index


def format_index(index: Column | str) -> Column:
    """Format to one decimal without digit grouping. Small negatives keep their sign: ``'-0.0'``."""
    rounded = signum(index) * round_index(F.abs(index))
    return translate(format_number(rounded, 1), ",", "")


def format_mdt(mdt: Column | str) -> Column:
    """Format as an integer with a space as the thousands separator: ``'12 480'``."""
    return translate(format_number(mdt, 0), ",", " ")


def format_length(length: Column | str) -> Column:
    """Format as an integer without digit grouping, rounding half to even."""
    return translate(format_number(bround(length), 0), ",", "")


def metres_to_kilometres(metres: Column) -> Column:
    """Convert metres to kilometres without rounding."""
    return metres / 1000
