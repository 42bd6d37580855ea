"""Well-known binary (WKB) LineString parsing, and distances in a local planar projection.

Coordinates are in degrees, with ``x`` as longitude and ``y`` as latitude. Distances are in metres
from the reference point in the ``lon`` and ``lat`` columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    cos,
    greatest,
    hypot,
    least,
    length,
    lit,
    radians,
    sequence,
    shiftleft,
    shiftright,
    signum,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

METRES_PER_DEGREE = 111_195

_WKB_LINE_STRING = 2
_HEADER_BYTES, _VERTEX_BYTES = 9, 16
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023


def is_valid_coordinate(x: Column, y: Column) -> Column:
    """Check coordinate ranges, excluding the poles. NaN compares above every number and fails."""
    return x.between(-180, 180) & (y > -90) & (y < 90)


def line_vertices(wkb: Column) -> Column:
    """Parse a 2D WKB LineString into ``x``, ``y`` vertices; return null for any other input."""
    little_endian = substring(wkb, 1, 1) == lit(b"\x01")

    def read_uint32(offset: Column) -> Column:
        """Read the unsigned 32-bit integer at the zero-based byte ``offset``."""
        reversed_bytes = concat(*[substring(wkb, offset + i, 1) for i in (4, 3, 2, 1)])
        big_endian_bytes = when(little_endian, reversed_bytes).otherwise(
            substring(wkb, offset + 1, 4)
        )
        return conv(F.hex(big_endian_bytes), 16, 10).cast("long")

    def read_double(offset: Column) -> Column:
        high, low = (
            read_uint32(offset + when(little_endian, pos).otherwise(4 - pos))
            for pos in (4, 0)
        )
        bits = array(shiftleft(high, 32).bitwiseOR(low))
        return transform(bits, _double_from_bits)[0]

    def read_vertex(index: Column) -> Column:
        offset = _HEADER_BYTES + _VERTEX_BYTES * index
        return struct(
            read_double(offset).alias("x"), read_double(offset + 8).alias("y")
        )

    n_vertices = read_uint32(lit(5))
    well_formed = (
        (little_endian | (substring(wkb, 1, 1) == lit(b"\x00")))
        & (read_uint32(lit(1)) == _WKB_LINE_STRING)
        & (n_vertices >= 2)
        & (length(wkb) == _HEADER_BYTES + _VERTEX_BYTES * n_vertices)
    )
    return when(well_formed, transform(sequence(lit(0), n_vertices - 1), read_vertex))


def distance_to_segment(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the distance to the nearest point on a line segment."""
    (start_x, start_y), (dx, dy) = _offset(x1, y1), _degrees_to_metres(x2 - x1, y2 - y1)
    fraction = try_divide(-(start_x * dx + start_y * dy), dx**2 + dy**2)
    fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
    return hypot(start_x + fraction * dx, start_y + fraction * dy)


def distance_to_box(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Return the distance to a bounding box, or 0 if the reference point is inside it."""
    x = least(greatest("lon", west), east)
    y = least(greatest("lat", south), north)
    return distance_to_point(x, y)


def distance_to_point(x: Column, y: Column) -> Column:
    return hypot(*_offset(x, y))


def _offset(x: Column, y: Column) -> tuple[Column, Column]:
    return _degrees_to_metres(x - col("lon"), y - col("lat"))


def _degrees_to_metres(delta_lon: Column, delta_lat: Column) -> tuple[Column, Column]:
    return (
        delta_lon * METRES_PER_DEGREE * cos(radians("lat")),
        delta_lat * METRES_PER_DEGREE,
    )


def _double_from_bits(bits: Column) -> Column:
    """Decode an IEEE 754 double from its 64 bits. Infinities and NaN both decode as infinite."""
    exponent = shiftright(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    implicit_bit = when(exponent > 0, 2**_FRACTION_BITS).otherwise(0)
    significand = bits.bitwiseAND(2**_FRACTION_BITS - 1) + implicit_bit
    scale = F.pow(
        lit(2.0), greatest(exponent, lit(1)) - _EXPONENT_BIAS - _FRACTION_BITS
    )
    return signum(bits) * significand * scale
