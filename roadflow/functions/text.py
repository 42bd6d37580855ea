"""String expressions for names, labels and road references."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat_ws,
    initcap,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
)

# Placeholder for missing values in labels, lists and landed extracts.
MISSING_TEXT = "NA"

# Unicode collation for Norwegian Bokmål.
_COLLATION = "nb"

_ROAD_PATTERN = r"^[A-Za-z]+[0-9]+"
# Section, subsection and metre, as in "EV10 S12D1 m305". Eighteen digits always fit a bigint.
_ROAD_POSITION_PATTERN = (
    _ROAD_PATTERN + r" [Ss]([0-9]{1,18})[Dd]([0-9]{1,18}) [Mm]([0-9]{1,18})(?![0-9])"
)


def norwegian_sort_key(text: Column | str) -> Column:
    """Apply Norwegian collation: æ, ø and å sort after z, and case only breaks ties."""
    return collate(text, _COLLATION)


def title_case(text: Column | str) -> Column:
    """Capitalise at Unicode word boundaries: ``'NORD-ØST (FV27)'`` gives ``'Nord-Øst (Fv27)'``.

    Without a collation ``initcap`` starts a word only after a space. The result is plain text
    again, so later comparisons stay exact.
    """
    return collate(initcap(norwegian_sort_key(text)), "UTF8_BINARY")


def strip_tags(text: Column, tags: Iterable[str]) -> Column:
    """Remove every occurrence of each literal, case-sensitive tag, in the given order."""
    for tag in tags:
        text = replace(text, lit(tag))
    return text


def fill_missing_text(text: Column | str) -> Column:
    """Replace null with :data:`MISSING_TEXT`."""
    return coalesce(text, lit(MISSING_TEXT))


def point_label(road: Column | str, name: Column | str) -> Column:
    """Build a point's display label from its road and name, separated by a space. Never null."""
    return concat_ws(" ", fill_missing_text(road), fill_missing_text(name))


def road_of(road_reference: Column | str) -> Column:
    """Extract the leading road number, or null if absent: ``'EV10 S1D1 m5'`` gives ``'Ev10'``."""
    return initcap(regexp_substr(road_reference, lit(_ROAD_PATTERN)))


def parse_road_position(road_reference: Column | str) -> dict[str, Column]:
    """Parse ``section``, ``subsection`` and ``metre`` as integers; all null for malformed input."""
    return {
        field: regexp_extract(road_reference, _ROAD_POSITION_PATTERN, group).try_cast(
            "bigint"
        )
        for group, field in enumerate(("section", "subsection", "metre"), start=1)
    }
