"""Exact nearest-line search for points, at any distance and without a cross join.

Segments are sorted along a space-filling curve and packed into a balanced tree of bounding boxes
(a packed R-tree), with one table per level. The search runs one join per level, each time pruning
the boxes that cannot contain a point's nearest line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    ceil,
    col,
    conv,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    min_by,
    sequence,
    size,
)

from roadflow.functions.geometry import (
    distance_to_box,
    distance_to_point,
    distance_to_segment,
)
from roadflow.operators.execution import materialize_sized
from roadflow.operators.joins import lookup_join
from roadflow.operators.ordering import with_position

FAN_OUT = 32

_COORDINATE_COLUMNS = ["lon", "lat"]
_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_BBOX_AGGREGATES = {"west": F.min, "south": F.min, "east": F.max, "north": F.max}
# Tolerance for rounding error, since box and segment distances use different formulas.
_ROUNDING_METRES = 1e-4


def nearest_lines(
    points: DataFrame, lines: DataFrame, tie_metres: float, fan_out: int = FAN_OUT
) -> DataFrame:
    """Find the nearest ``line`` and its ``distance`` for each distinct ``lon`` and ``lat``.

    ``lines`` has an id ``line`` and its ``vertices``. Lines within ``tie_metres`` of the minimum
    distance are tied, and the lowest id is returned. If ``lines`` is empty, so is the result.
    """
    leaves = with_position(
        _split_segments(_extract_segments(lines)), [_z_order(), *_ENDPOINT_COLUMNS]
    )
    levels = [leaves.withColumn("node", col("position") - 1)]
    n_nodes = leaves.count()
    while n_nodes > fan_out:
        levels.append(materialize_sized(_build_parent_level(levels[-1], fan_out)))
        n_nodes = -(-n_nodes // fan_out)

    def join_children(candidates: DataFrame, level: DataFrame) -> DataFrame:
        children = level.withColumn("parent", expr(f"node DIV {fan_out}"))
        parents = candidates.select(*_COORDINATE_COLUMNS, col("node").alias("parent"))
        return lookup_join(parents, children, ["parent"], "inner")

    point_window = Window.partitionBy(*_COORDINATE_COLUMNS)
    candidates = (
        points.select(*_COORDINATE_COLUMNS)
        .distinct()
        .withColumn("node", lit(0).cast("long"))
    )
    # Materialise, or Spark would see that the first join key is a constant and plan a cross join.
    candidates = materialize_sized(candidates)
    for level in reversed(levels[1:]):
        upper_bound = F.min(distance_to_point(col("x"), col("y"))).over(point_window)
        within_bound = (
            distance_to_box(*map(col, _BBOX_AGGREGATES))
            <= upper_bound + tie_metres + _ROUNDING_METRES
        )
        candidates = (
            join_children(candidates, level)
            .withColumn("reachable", within_bound)
            .where("reachable")
        )
    return (
        join_children(candidates, levels[0])
        .select(
            *_COORDINATE_COLUMNS,
            "line",
            distance_to_segment(*map(col, _ENDPOINT_COLUMNS)).alias("own_distance"),
        )
        .withColumn("distance", F.min("own_distance").over(point_window))
        .where(col("own_distance") <= col("distance") + tie_metres)
        .groupBy(*_COORDINATE_COLUMNS, "distance")
        .agg(F.min("line").alias("line"))
    )


def _extract_segments(lines: DataFrame) -> DataFrame:
    """Return each distinct segment with the lowest id of any ``line`` that contains it."""
    vertices = col("vertices")
    n_segments = size("vertices") - 1
    starts, ends = (
        F.slice(vertices, start_index, n_segments) for start_index in (1, 2)
    )
    pairs = lines.select("line", inline(arrays_zip(starts.alias("a"), ends.alias("b"))))
    segments = pairs.select("line", "a.x", "a.y", "b.x", "b.y").toDF(
        "line", *_ENDPOINT_COLUMNS
    )
    return materialize_sized(
        segments.groupBy(*_ENDPOINT_COLUMNS).agg(F.min("line").alias("line"))
    )


def _split_segments(segments: DataFrame) -> DataFrame:
    """Split segments into pieces, one row each, with a bounding box and start point ``x``, ``y``.

    A long segment would inflate all its ancestors' boxes, so pieces are capped at twice the mean
    segment length. This adds at most 50% more rows.
    """
    x1, y1, x2, y2 = map(col, _ENDPOINT_COLUMNS)
    length = hypot(x2 - x1, y2 - y1)
    max_length = 2 * (segments.agg(avg(length)).first()[0] or 1.0)
    n_pieces = greatest(ceil(length / max_length), lit(1))
    fractions = [(col("piece") + offset) / n_pieces for offset in (0, 1)]
    xs, ys = (
        [a + fraction * (b - a) for fraction in fractions]
        for a, b in ((x1, x2), (y1, y2))
    )
    return segments.withColumn(
        "piece", explode(sequence(lit(0), n_pieces - 1))
    ).withColumns(
        {
            "x": xs[0],
            "west": least(*xs),
            "east": greatest(*xs),
            "y": ys[0],
            "south": least(*ys),
            "north": greatest(*ys),
        }
    )


def _build_parent_level(level: DataFrame, fan_out: int) -> DataFrame:
    """Merge every ``fan_out`` consecutive nodes into a bounding box with the first node's point."""
    return level.groupBy(expr(f"node DIV {fan_out}").alias("node")).agg(
        *[agg_func(side).alias(side) for side, agg_func in _BBOX_AGGREGATES.items()],
        *[min_by(axis, level["node"]).alias(axis) for axis in ("x", "y")],
    )


def _z_order() -> Column:
    """Compute the Z-order key of ``x`` and ``y``, interleaving bits by parsing them in base 4."""
    x, y = (
        conv(F.bin(floor((col(axis) + 256) * 2**21)), 4, 10).cast("long")
        for axis in "xy"
    )
    return 2 * y + x
