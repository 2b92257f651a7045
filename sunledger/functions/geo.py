"""Geospatial column expressions.

Positions are Earth-centred Cartesian coordinates in metres, indexed on a grid of cubic cells. This
avoids special cases at the antimeridian and the poles, and the chord distance between two points
increases monotonically with their great-circle distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from sunledger.functions.text import as_column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")

# Distances are rounded to whole metres, so pad the search radius by this margin to avoid missing matches.
ROUNDING_MARGIN_M = 0.501

_Z_ORDER_BITS = 28


def has_valid_location() -> Column:
    """Return whether a system has valid coordinates. The site uses (0, 0) for a missing location."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def xyz_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build a struct with fields `x`, `y` and `z` by calling `component_fn` for each axis."""
    return struct(*[component_fn(axis).alias(axis) for axis in AXES])


def point() -> Column:
    """Convert a row's `latitude` and `longitude` to Cartesian coordinates."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    direction = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    return xyz_struct(lambda axis: direction[axis] * EARTH_RADIUS_M)


def length(component_fn: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector whose components are given by `component_fn`."""
    x, y, z = map(component_fn, AXES)
    return sqrt(x * x + y * y + z * z)


def chord_distance_m(point_a: Column | str, point_b: Column | str) -> Column:
    """Return the Euclidean distance between two points, in metres."""
    return length(lambda axis: as_column(point_a)[axis] - as_column(point_b)[axis])


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    central_angle = 2 * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(central_angle * EARTH_RADIUS_M + 0.5)


def distance_m(point_a: Column | str, point_b: Column | str) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    return chord_to_arc_m(chord_distance_m(point_a, point_b))


def cube(position: Column | str, cell_size: Column | float) -> Column:
    """Return the index of the cell containing a point, in a cubic grid with edge length `cell_size`."""
    return xyz_struct(lambda axis: floor(as_column(position)[axis] / cell_size))


def z_order() -> Column:
    """Return the Z-order (Morton) code of `latitude` and `longitude`. Close codes usually mean nearby locations."""

    def spread_bits(column_name: str) -> Column:
        quantized = floor((col(column_name) + 180) / 360 * (2**_Z_ORDER_BITS - 1))
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits("latitude") * 2 + spread_bits("longitude")
