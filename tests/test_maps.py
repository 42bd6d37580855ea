"""Tests for map layers and line simplification. The invalid geometries are synthetic."""

import json
import math
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from roadflow.functions.geometry import METRES_PER_DEGREE
from roadflow.functions.thinning import select_vertex_indices
from roadflow.plans import catalog_sql, indices_sql
from roadflow.plans.report import publish_route_map
from tests.comparing import assert_rows_equal, run_sql
from tests.datasets import index, point, write_inputs
from tests.test_nearest import wkb


def assert_simplified(
    points: list[complex], indices: list[int], tolerance: float
) -> None:
    def get_max_deviation(start: int, end: int) -> float:
        chord = points[end] - points[start]
        offsets = [vertex - points[start] for vertex in points[start : end + 1]]
        return max(
            abs(v - chord * min(max((v / (chord or 1)).real, 0), 1)) for v in offsets
        )

    assert indices == sorted({0, *indices, len(points) - 1})
    assert all(
        get_max_deviation(*span) <= tolerance + 1e-6 for span in pairwise(indices)
    )
    assert all(
        get_max_deviation(*span) > tolerance - 1e-6
        for span in zip(indices, indices[2:])
    )


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(-3, 3), st.integers(-3, 3)), min_size=2),
    st.integers(0, 6),
)
def test_simplification_meets_tolerance_without_redundant_vertices(steps, tolerance):
    points = np.cumsum(steps, axis=0, dtype=float)
    assert_simplified(
        [complex(*xy) for xy in points],
        select_vertex_indices(points, tolerance),
        tolerance,
    )


def test_map_includes_all_routes_and_route_points(spark, generated_dir):
    map_df = publish_route_map(spark, generated_dir)
    assert_rows_equal(
        map_df.drop("geometry"),
        run_sql(
            f"""
        SELECT 'point', route_id, point_id, point_label, NULL FROM ({catalog_sql.ROUTE_POINTS})
        UNION ALL
        SELECT 'route', route_id, NULL, routes.route_name, summer FROM routes LEFT JOIN (
            FROM ({indices_sql.ROUTE_INDEX_TABLE}) WHERE index_period = '2021 - 2022'
        ) USING (route_id)
    """,
            generated_dir,
        ),
    )

    geometries = dict(
        map_df.where("layer = 'route'").select("route_id", "geometry").collect()
    )
    for route in pq.read_table(f"{generated_dir}/routes.parquet").to_pylist():
        if route["geometry"] is None:
            assert geometries[route["route_id"]] is None
            continue
        line = np.frombuffer(route["geometry"], "<f8", offset=9).reshape(-1, 2).tolist()
        indices = list(
            map(line.index, json.loads(geometries[route["route_id"]])["coordinates"])
        )
        lon_scale = math.cos(math.radians(line[0][1]))
        assert_simplified(
            [complex(x * lon_scale, y) * METRES_PER_DEGREE for x, y in line],
            indices,
            500,
        )


def test_map_preserves_special_characters_and_nulls_invalid_geometries(
    spark, example_dir, tmp_path
):
    label = 'Sør "veg"\r\nny\\'
    geometries = [
        wkb(10, 60, 10.5, 60.001, 11 / 3 + 8, 60, order=">"),
        None,
        b"",
        wkb(10, 60),
        wkb(10, 60, math.nan, 61),
        wkb(10, 60, 11, 90),
        wkb(10, 60, 11, 61)[:-1],
    ]
    locations = [
        {"lon": 1e-7, "lat": -1 / 3},
        {"lon": 181.0, "lat": 0.0},
        {"lon": None, "lat": 1.0},
    ]
    data_dir = write_inputs(
        tmp_path / "raw",
        routes=[
            (n, None if n else label, geometry) for n, geometry in enumerate(geometries)
        ],
        route_links=[(1, 5, 0, label, 1.0)],
        points=[
            point(n, f"P{n}", link_id=5) | location
            for n, location in enumerate(locations)
        ],
        point_indices=[
            index("P0", 2022, 7, 0.0, 4, 5),
            index("P0", 2021, 7, 0.0, 4, 8),
        ],
    )
    publish_route_map(spark, example_dir, output_dir=tmp_path / "map")
    line_geojson = (
        '{"type":"LineString","coordinates":[[10.0,60.0],[11.666666666666666,60.0]]}'
    )
    point_geojson = '{"type":"Point","coordinates":[1.0E-7,-0.3333333333333333]}'
    assert_rows_equal(
        publish_route_map(spark, data_dir, output_dir=tmp_path / "map"),
        [
            ("route", 0, None, label, 25.0, line_geojson),
            *(("route", n, None, None, None, None) for n in range(1, len(geometries))),
            *(
                ("point", 0, f"P{n}", "NA NA", None, None if n else point_geojson)
                for n in range(3)
            ),
        ],
    )
    files = tmp_path.glob("map/route.geojsonl/part-*")
    features = [
        json.loads(text) for file in files for text in file.read_bytes().splitlines()
    ]
    properties = {"route_id": 0, "label": label, "summer": 25.0}
    assert {
        "type": "Feature",
        "geometry": json.loads(line_geojson),
        "properties": properties,
    } in features
    assert (
        sum(feature["geometry"] is None for feature in features) == len(geometries) - 1
    )


def test_empty_inputs_produce_empty_map(spark, empty_dir):
    assert publish_route_map(spark, empty_dir).collect() == []
