"""Builds a convex hull around the dense cells of each group of points, and joins points to the areas containing them.

Geometry is planar, in degrees of longitude and latitude. Points are first aggregated into one-degree cells, so later
steps are bounded by the grid size regardless of a group's point count. Each group's longitudes are wrapped to a
360-degree range centred on its densest cell, so an area may cross the antimeridian.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    inline,
    lit,
    nullif,
    pmod,
    rint,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from sunledger.functions.geo import has_valid_location
from sunledger.operators.rows import join_skewed_to_aggregate, union_all
from sunledger.runtime import materialize, register_pickle_by_value
from sunledger.schemas import BIGINT, build_struct_type

register_pickle_by_value(__name__)

MIN_POINTS = 3
CORE_PERCENT = 95
MARGIN_DEGREES = 1

# The half-plane per_x * x + per_y * y + constant >= 0.
_HALF_PLANE_TYPE = build_struct_type(
    {"per_x": BIGINT, "per_y": BIGINT, "constant": BIGINT}
)
_STRIP_COLUMNS = dict.fromkeys(("west", "east", "south", "north"), BIGINT) | {
    "floor": _HALF_PLANE_TYPE,
    "roof": _HALF_PLANE_TYPE,
}

# Coordinates are split into a multiple of this and a remainder. Multiplying either by a small integer is exact.
_COORDINATE_QUANTUM = 2.0**-30


def build_area_hulls(
    points: DataFrame,
    group_col: str,
    min_points: int = MIN_POINTS,
    core_percent: float = CORE_PERCENT,
    margin: int = MARGIN_DEGREES,
) -> DataFrame:
    """Build each group's area as one row per one-degree longitude strip, for `join_containing_areas`.

    The area is the convex hull of the group's core cells, each buffered by `margin` degrees. A core cell has at least
    `min_points` points, and all denser cells together hold less than `core_percent` of the group. Only the top and
    bottom of each grid column can affect the hull, so each column is reduced with a min/max aggregation.
    """
    cells = _with_grid_cell(points).groupBy(group_col, "cell_x", "cell_y").count()
    group_window = Window.partitionBy(group_col)
    count = col("count")
    denser_total = F.sum(count).over(
        group_window.orderBy(count.desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    is_core = (count >= min_points) & (
        100 * coalesce(denser_total, lit(0))
        < core_percent * F.sum(count).over(group_window)
    )
    centre = first("cell_x").over(group_window.orderBy(count.desc(), "cell_x"))
    core_cells = cells.select(
        group_col, "cell_x", "cell_y", is_core.alias("is_core"), centre.alias("centre")
    ).where("is_core")
    wrapped_x = (
        col("centre") - 180 + pmod(col("cell_x") - col("centre") + 180, lit(360))
    )
    column_bounds = core_cells.groupBy(group_col, "centre", wrapped_x.alias("x")).agg(
        (F.min("cell_y") - margin).alias("south"),
        (F.max("cell_y") + 1 + margin).alias("north"),
    )
    box = array(col("x") - margin, col("x") + 1 + margin, "south", "north")
    strips_type = ArrayType(build_struct_type(_STRIP_COLUMNS))

    @arrow_udf(strips_type)
    def hull_strips_udf(areas: pa.Array) -> pa.Array:
        return pa.array(
            [list(_convex_hull_strips(boxes)) for boxes in areas.to_pylist()],
            to_arrow_type(strips_type),
        )

    areas = column_bounds.groupBy(group_col, "centre").agg(
        collect_list(box).alias("boxes")
    )
    strips = areas.select(group_col, "centre", inline(hull_strips_udf("boxes")))
    return strips.where((col("west") - col("centre")).between(-180, 179)).drop("centre")


def join_containing_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each point to every area containing it (boundary included), adding the area's group column.

    Points need a `latitude` and a `longitude` in [-180, 180]. They are joined to strips on their grid cell and
    then tested against only two edges. The test has no rounding error for coordinates that are zero or at least
    1e-6 degrees in magnitude.
    """
    cells = areas.withColumn("cell_y", explode(sequence("south", "north")))
    cells = cells.withColumn("cell_x", pmod(col("west") + 180, lit(360)) - 180)
    shift = col("west") - floor("longitude")
    is_inside = (
        (col("longitude") <= col("east") - shift)
        & _is_in_half_plane("floor", shift)
        & _is_in_half_plane("roof", shift)
    )
    matched = join_skewed_to_aggregate(
        _with_grid_cell(points), cells, ["cell_x", "cell_y"]
    ).where(is_inside)
    return matched.select(*points.columns, *areas.drop(*_STRIP_COLUMNS).columns)


def check_system_locations(systems: DataFrame) -> DataFrame:
    """Check each system with a valid location against its country's area.

    `status` is `inside`, `outside`, or `no_area` if the country has no area. `other_count` is the number of other
    countries whose area contains the system, and `other_country_sid` is the lowest of their IDs.
    """
    located = systems.where(has_valid_location()).select(
        "sid", "country_sid", "latitude", "longitude"
    )
    areas = materialize(build_area_hulls(located, "country_sid"), "areas")
    countries_with_area = areas.select(
        "country_sid", lit(True).alias("has_area")
    ).distinct()
    area_matches = join_containing_areas(
        located, areas.withColumnRenamed("country_sid", "area")
    )
    is_own_country = col("area") == col("country_sid")
    other_country = nullif("area", "country_sid")
    status = (
        when(bool_or(is_own_country), "inside")
        .when(bool_or("has_area"), "outside")
        .otherwise("no_area")
    )
    return (
        union_all(
            [
                join_skewed_to_aggregate(
                    located, countries_with_area, "country_sid", "left"
                ),
                area_matches,
            ]
        )
        .groupBy("sid", "country_sid")
        .agg(
            status.alias("status"),
            F.count(other_country).alias("other_count"),
            F.min(other_country).alias("other_country_sid"),
        )
    )


def _with_grid_cell(points: DataFrame) -> DataFrame:
    west = pmod(floor("longitude") + 180, lit(360)) - 180
    return points.withColumns({"cell_x": west, "cell_y": floor("latitude")})


def _is_in_half_plane(half_plane_col: str, shift: Column) -> Column:
    """Test whether the point, shifted east, lies in a half-plane. Summing two exact terms gives the exact sign."""
    x_coeff, y_coeff, constant = (
        col(half_plane_col)[name] for name in _HALF_PLANE_TYPE.names
    )
    x, y = col("longitude"), col("latitude")
    quantized_x, quantized_y = (
        rint(degrees / _COORDINATE_QUANTUM) * _COORDINATE_QUANTUM for degrees in (x, y)
    )
    quantized_term = x_coeff * (quantized_x + shift) + y_coeff * quantized_y + constant
    return (
        quantized_term + (x_coeff * (x - quantized_x) + y_coeff * (y - quantized_y))
        >= 0
    )


def _convex_hull_strips(boxes: list[list[int]]) -> Iterator[tuple]:
    """Yield the boxes' convex hull as strips from west to east. The last is the zero-width eastern boundary."""
    lower_edges = _lower_hull_edges(
        (x, south) for west, east, south, _ in boxes for x in (west, east)
    )
    mirrored_upper_edges = _lower_hull_edges(
        (x, -north) for west, east, _, north in boxes for x in (west, east)
    )
    for west, lower_edge in lower_edges.items():
        east = west + (west + 1 in lower_edges)
        x_coeff, y_coeff, constant = mirrored_upper_edges[west]
        south = min(
            -(lower_edge[0] * x + lower_edge[2]) // lower_edge[1] for x in (west, east)
        )
        north = max((x_coeff * x + constant) // y_coeff for x in (west, east))
        yield west, east, south, north, lower_edge, (x_coeff, -y_coeff, constant)


def _lower_hull_edges(
    corners: Iterable[tuple[int, int]],
) -> dict[int, tuple[int, int, int]]:
    """Map each integer x to the half-plane above the lower hull edge at x, using Andrew's monotone chain."""

    def half_plane_above(
        start: tuple[int, int], end: tuple[int, int]
    ) -> tuple[int, int, int]:
        return (
            start[1] - end[1],
            end[0] - start[0],
            start[0] * end[1] - end[0] * start[1],
        )

    hull: list[tuple[int, int]] = []
    for x, y in sorted(dict(sorted(corners, reverse=True)).items()):
        while (
            len(hull) > 1
            and sum(map(int.__mul__, half_plane_above(*hull[-2:]), (x, y, 1))) <= 0
        ):
            hull.pop()
        hull.append((x, y))
    return {
        x: half_plane_above(start, end)
        for start, end in pairwise(hull)
        for x in range(start[0], end[0] + 1)
    }
