"""Map layers for the report. Each row has a feature's properties and its GeoJSON ``geometry``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, forall, lit, struct, transform, when

from roadflow.functions.geometry import is_valid_coordinate, line_vertices
from roadflow.functions.measures import pooled_index
from roadflow.functions.thinning import simplify_line
from roadflow.operators.execution import with_pushdown_barrier


def build_route_layer(
    routes: DataFrame, indices: DataFrame, year: int, tolerance_m: float
) -> DataFrame:
    """Return each route's ``route_id``, ``label``, ``summer`` index in ``year`` and simplified line.

    The geometry is null unless it is a line with valid coordinates. Lines are simplified before
    the join, so the large original geometries are never shuffled.
    """
    vertices = col("vertices")
    valid_vertices = when(
        forall(vertices, lambda vertex: is_valid_coordinate(vertex["x"], vertex["y"])),
        vertices,
    )
    lines = with_pushdown_barrier(
        routes, "vertices", line_vertices(col("geometry"))
    ).select(
        "route_id",
        col("route_name").alias("label"),
        simplify_line(valid_vertices, tolerance_m).alias("vertices"),
    )
    year_indices = indices.where(col("year") == year)
    route_indices = year_indices.groupBy("route_id").agg(pooled_index().alias("summer"))
    coordinates = transform(vertices, lambda vertex: array(vertex["x"], vertex["y"]))
    return lines.join(route_indices, "route_id", "left").select(
        "route_id",
        "label",
        "summer",
        _geometry(vertices.isNotNull(), "LineString", coordinates),
    )


def build_point_layer(members: DataFrame) -> DataFrame:
    """Return each route counter's ``route_id``, ``point_id``, ``label`` and location, if valid."""
    lon, lat = col("lon"), col("lat")
    return members.select(
        "route_id",
        "point_id",
        col("point_label").alias("label"),
        _geometry(is_valid_coordinate(lon, lat), "Point", array(lon, lat)),
    )


def _geometry(is_valid: Column, geometry_type: str, coordinates: Column) -> Column:
    geometry = struct(
        lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    return when(is_valid, geometry).alias("geometry")
