"""Select the top-ranked rows of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.joins import lookup_join


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Keep the rows with the highest ``measure`` in each group, including ties.

    Null keys form one group. A null measure ranks last, so if all of a group's measures are null,
    all its rows tie and are kept. Rows are joined to their group's maximum instead of being
    ranked, so even a large tie does not end up in a single task.

    ``df`` is read twice; materialise it first if it is expensive to compute.
    """
    group_maxima = df.groupBy(*keys).agg(F.max(measure).alias(measure))
    return lookup_join(df, group_maxima, [*keys, measure], "left_semi")
