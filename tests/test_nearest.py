"""Tests for nearest-route search against brute force. The invalid geometries are synthetic."""

import math
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from roadflow.functions.geometry import METRES_PER_DEGREE, line_vertices
from roadflow.operators.nearest import nearest_lines
from roadflow.plans.catalog import point_nearest_route
from tests.comparing import assert_rows_equal
from tests.datasets import make_df, point, write_inputs


def wkb(*coordinates: float, order: str = "<", kind: int = 2) -> bytes:
    n = len(coordinates)
    return struct.pack(f"{order}?II{n}d", order == "<", kind, n // 2, *coordinates)


def brute_force_nearest(lon: float, lat: float, lines: dict[int, np.ndarray]) -> tuple:
    distances = {}
    for line_id, vertices in lines.items():
        projected = (
            (vertices - [lon, lat])
            * [math.cos(math.radians(lat)), 1]
            * METRES_PER_DEGREE
        )
        starts = projected[:-1]
        deltas = np.diff(projected, axis=0)
        fractions = -(starts * deltas).sum(axis=1) / np.maximum(
            (deltas**2).sum(axis=1), 1e-300
        )
        distances[line_id] = np.hypot(
            *(starts + fractions.clip(0, 1)[:, None] * deltas).T
        ).min()
    min_dist = min(distances.values())
    nearest_id = min(
        line_id for line_id, dist in distances.items() if dist <= min_dist + 0.001
    )
    return nearest_id, pytest.approx(min_dist, abs=1e-6)


@pytest.mark.parametrize("order", "<>")
def test_wkb_coordinates_are_decoded_exactly(spark, order):
    coordinates = [
        0.0,
        -0.1,
        1 / 3,
        179.99999999999997,
        5e-324,
        -2.5e-308,
        1.7e308,
        -63.123456789,
    ]
    df = make_df(spark, "wkb binary", [(wkb(*coordinates, order=order),)])
    (vertices,) = df.select(line_vertices(col("wkb"))).first()
    assert [coordinate for vertex in vertices for coordinate in vertex] == coordinates


def test_deep_spatial_index_finds_nearest_line_for_near_and_far_points(spark):
    rng = np.random.default_rng(1)
    lines = {
        n: rng.uniform(58, 62, 2) + rng.normal(0, 0.03, (9, 2)).cumsum(0)
        for n in range(40)
    }
    lines |= {
        40: lines[7],
        41: np.array([[-170.0, -80.0], [170.0, 80.0]]),
        42: np.ones((2, 2)),
    }
    points = np.vstack(
        [rng.uniform(58, 62, (150, 2)), rng.uniform(-89, 89, (50, 2)), lines[7]]
    )
    line_rows = [
        (line_id, list(map(tuple, coords.tolist())))
        for line_id, coords in lines.items()
    ]
    matches = nearest_lines(
        make_df(spark, "lon double, lat double", points.tolist()),
        make_df(
            spark, "line long, vertices array<struct<x: double, y: double>>", line_rows
        ),
        tie_metres=0.001,
        fan_out=5,
    ).collect()
    assert len(matches) == len(points)
    assert all(
        (row.line, row.distance) == brute_force_nearest(row.lon, row.lat, lines)
        for row in matches
    )


def test_ignores_invalid_geometries_and_treats_distances_within_1mm_as_ties(
    spark, tmp_path
):
    degrees_per_mm = 0.001 / METRES_PER_DEGREE
    invalid_lines = [
        None,
        b"",
        wkb(0, 0),
        wkb(0, 0, 1, 0)[:-1],
        wkb(0, 0, 1, 0) + b"\0",
        wkb(0, 0, 1, 0, kind=4),
        b"\2" + wkb(0, 0, 1, 0, order=">")[1:],
        wkb(0, 0, 0, 90),
        wkb(0, 0, math.nan, 0),
    ]
    parallel_lines = [
        wkb(-1, 1 + gap * degrees_per_mm, 1, 1 + gap * degrees_per_mm)
        for gap in (1.1, 0.9, 0)
    ]
    locations = [
        ("A", 0, 0),
        ("A", 9, 9),
        ("B", 0, 90),
        ("C", None, 0),
        ("D", math.nan, 0),
    ]
    data_dir = write_inputs(
        tmp_path,
        points=[
            point(source_order, point_id, link_id=source_order)
            | {"lon": lon, "lat": lat}
            for source_order, (point_id, lon, lat) in enumerate(locations)
        ],
        routes=[
            (route_id, None, geometry)
            for route_id, geometry in enumerate(invalid_lines + parallel_lines)
        ],
        route_links=[(1, 2, 77, None, None)],
    )
    assert_rows_equal(
        point_nearest_route(spark, data_dir),
        [
            ("A", None, 10, 111_195.0),
            ("B", 77, None, None),
            ("C", None, None, None),
            ("D", None, None, None),
        ],
    )


def test_no_nearest_route_when_routes_or_points_are_empty(spark, tmp_path, empty_dir):
    data_dir = write_inputs(tmp_path, points=[point(1, "A") | {"lon": 1.0, "lat": 1.0}])
    assert_rows_equal(point_nearest_route(spark, data_dir), [("A", None, None, None)])
    assert_rows_equal(point_nearest_route(spark, empty_dir), [])


def test_nearest_route_matches_brute_force_without_cross_join(spark, generated_dir):
    lines = {
        route["route_id"]: np.frombuffer(
            geometry, "><"[geometry[0]] + "f8", offset=9
        ).reshape(-1, 2)
        for route in pq.read_table(f"{generated_dir}/routes.parquet").to_pylist()
        if (geometry := route["geometry"])
    }
    point_rows = (
        pq.read_table(f"{generated_dir}/points.parquet")
        .sort_by("source_order")
        .to_pylist()
    )
    locations = {
        row["point_id"]: (row["lon"], row["lat"]) for row in reversed(point_rows)
    }
    result_df = point_nearest_route(spark, generated_dir)
    assert {row[0]: row[2:] for row in result_df.collect()} == {
        point_id: (
            (None, None) if None in location else brute_force_nearest(*location, lines)
        )
        for point_id, location in locations.items()
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
