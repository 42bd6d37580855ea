"""Polyline simplification for map display."""

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roadflow.functions.geometry import METRES_PER_DEGREE

# Pickle this module by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify_line(vertices: Column, tolerance_m: float) -> Column:
    """Simplify a line to an ordered subset of its ``x``/``y`` vertices, keeping both endpoints.

    Every dropped vertex lies within ``tolerance_m`` of the segment that replaces it, and no
    remaining vertex can be dropped without exceeding the tolerance. Distances use an
    equirectangular projection at the latitude of the first vertex. A null line stays null.
    """

    @arrow_udf("array<struct<x: double, y: double>>")
    def simplify(lines: pa.Array) -> pa.Array:
        flat = lines.flatten()
        degrees = np.column_stack([flat.field("x"), flat.field("y")])
        offsets = np.append(0, np.cumsum(lines.value_lengths().fill_null(0)))
        keep_mask = np.zeros(len(flat), bool)
        for start, end in pairwise(np.unique(offsets).tolist()):
            scale = (
                np.array([math.cos(math.radians(degrees[start, 1])), 1])
                * METRES_PER_DEGREE
            )
            metres = (degrees[start:end] - degrees[start]) * scale
            keep_mask[start:end][select_vertex_indices(metres, tolerance_m)] = True
        offsets = np.append(0, np.cumsum(keep_mask))[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, flat.filter(keep_mask), mask=lines.is_null()
        )

    return simplify(vertices)


def select_vertex_indices(points: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices of the points that :func:`simplify_line` keeps.

    Each segment is split at its farthest point, as in Douglas-Peucker (1973). Later splits can make
    an earlier point redundant, so redundant points are popped before each new one is appended.
    """
    selected, stack = [0], [len(points) - 1]
    while stack:
        index, distance = _find_farthest_point(points, selected[-1], stack[-1])
        if distance > tolerance:
            stack.append(index)
            continue
        while (
            len(selected) > 1
            and _find_farthest_point(points, selected[-2], stack[-1])[1] <= tolerance
        ):
            selected.pop()
        selected.append(stack.pop())
    return selected


def _find_farthest_point(
    points: np.ndarray, first: int, last: int
) -> tuple[int, float]:
    """Return the index and distance of the intermediate point farthest from the segment."""
    if last - first < 2:
        return first, -math.inf
    interior = points[first + 1 : last] - points[first]
    segment = points[last] - points[first]
    fractions = np.clip(interior @ segment / (segment @ segment or 1), 0, 1)
    distances = np.hypot(*(interior - fractions[:, None] * segment).T)
    return first + 1 + int(distances.argmax()), distances.max()
