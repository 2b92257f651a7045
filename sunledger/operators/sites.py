"""Cluster systems spatially by transitively linking those within a given distance of each other.

System pairs are never enumerated. The globe is partitioned into cubes small enough that all points in a
cube are linked. The remaining work, finding linked neighbouring cubes and their connected components,
is bounded by geography rather than by the number of systems. This is the grid
method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015), and it is exact.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from sunledger.functions import geo
from sunledger.functions.solar import capacity_kw
from sunledger.operators.graph import connected_components, with_component
from sunledger.operators.rows import (
    join_skewed_to_aggregate,
    top_n_per_group,
    union_all,
)
from sunledger.runtime import checkpoint

LINK_DISTANCE_M = 2_000

# Maximum points per cube to compare directly. Cubes with more are subdivided until their links are resolved.
MAX_SAMPLE_POINTS = 32

# Stop subdividing below a micrometre, where the sampled points are representative of the whole cube.
_MIN_CUBE_SIDE_M = 1e-6

# A cube's diagonal equals the link distance, so links span up to two cubes per axis. Each pair is listed once.
_FORWARD_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def cluster_sites(
    systems: DataFrame,
    link_distance_m: int = LINK_DISTANCE_M,
    witnesses: int = MAX_SAMPLE_POINTS,
) -> DataFrame:
    """Return each system that has a valid location, with its cluster's lowest sid, system count and capacity."""
    # Size the cubes so that their diagonal just rounds down to the link distance.
    side_m = (link_distance_m + 0.49) / math.sqrt(3)
    located = (
        systems.filter(geo.has_valid_location())
        .select("sid", capacity_kw().alias("kw"), geo.point().alias("point"))
        .withColumn("cube", geo.cube("point", side_m))
    )
    links = _find_linked_cubes(
        located.select("point").distinct(), side_m, link_distance_m, witnesses
    )
    cubes = located.groupBy("cube").agg(
        F.min("sid").alias("sid"), count("*").alias("systems"), F.sum("kw").alias("kw")
    )
    cubes = _with_component(cubes, links)
    clusters = cubes.groupBy("component").agg(
        F.min("sid").alias("cluster_sid"),
        F.sum("systems").alias("cluster_size"),
        coalesce(F.sum("kw"), lit(0.0)).alias("cluster_kw"),
    )
    per_cube = join_skewed_to_aggregate(
        cubes.select("cube", "component"), clusters, "component"
    ).drop("component")
    return located.select("sid", "cube").join(per_cube, "cube").drop("cube")


def _summarize_cubes(points: DataFrame, side_m: float, witnesses: int) -> DataFrame:
    """Summarize each non-empty `cube` as `content`: bounding box, point count and up to `witnesses` sample points."""
    binned = points.withColumn("cube", geo.cube("point", side_m))
    bounding_boxes = binned.groupBy("cube").agg(
        geo.xyz_struct(lambda axis: F.min(f"point.{axis}")).alias("low"),
        geo.xyz_struct(lambda axis: F.max(f"point.{axis}")).alias("high"),
        count("*").alias("size"),
    )
    samples = top_n_per_group(binned, ["cube"], [xxhash64("point"), "point"], witnesses)
    summaries = bounding_boxes.join(
        samples.groupBy("cube").agg(collect_list("point").alias("witnesses")), "cube"
    )
    return summaries.select(
        "cube", struct("low", "high", "size", "witnesses").alias("content")
    )


def _is_linked(link_distance_m: int) -> Column:
    """Check whether cubes `a` and `b` contain a linked pair of points; null if their summaries are inconclusive."""

    def axis_gap(axis: str) -> Column:
        a_to_b = col(f"b.low.{axis}") - col(f"a.high.{axis}")
        b_to_a = col(f"a.low.{axis}") - col(f"b.high.{axis}")
        return greatest(a_to_b, b_to_a, lit(0.0))

    def has_neighbour_in_b(point: Column) -> Column:
        return exists(
            "b.witnesses", lambda other: geo.distance_m(point, other) <= link_distance_m
        )

    has_linked_sample = exists("a.witnesses", has_neighbour_in_b)
    all_compared = (size("a.witnesses") == col("a.size")) & (
        size("b.witnesses") == col("b.size")
    )
    is_out_of_range = geo.chord_to_arc_m(geo.length(axis_gap)) > link_distance_m
    return (
        when(is_out_of_range, False)
        .when(has_linked_sample, True)
        .when(all_compared, False)
    )


def _find_linked_cubes(
    points: DataFrame, side_m: float, link_distance_m: int, witnesses: int
) -> DataFrame:
    """Return the cube pairs (`left`, `right`) that contain a pair of points within the link distance."""
    cubes = checkpoint(_summarize_cubes(points, side_m, witnesses))
    offsets = expr(
        f"array({', '.join(f'array{offset}' for offset in _FORWARD_OFFSETS)})"
    )
    neighbour = geo.xyz_struct(
        lambda axis: col("left")[axis] + col("step")[geo.AXES.index(axis)]
    )
    pairs = (
        cubes.select(col("cube").alias("left"), explode(offsets).alias("step"))
        .select("left", neighbour.alias("right"))
        .join(cubes.toDF("right", "b").hint("shuffle_hash"), "right")
        .join(cubes.toDF("left", "a"), "left")
        .withColumns({"part_a": col("left"), "part_b": col("right")})
    )
    link_dfs = []
    while True:
        is_linked = _is_linked(link_distance_m).alias("linked")
        evaluated = checkpoint(
            pairs.select("left", "right", "part_a", "part_b", is_linked)
        )
        link_dfs.append(evaluated.filter("linked").select("left", "right"))
        unresolved = evaluated.filter(col("linked").isNull()).join(
            link_dfs[-1], ["left", "right"], "left_anti"
        )
        if side_m < _MIN_CUBE_SIDE_M or unresolved.isEmpty():
            return union_all(link_dfs).distinct()
        # Subdivide both cubes of each unresolved pair into octants and re-evaluate.
        cubes_to_split = unresolved.select(
            explode(array("part_a", "part_b")).alias("part")
        ).distinct()
        points = checkpoint(
            points.join(
                cubes_to_split, geo.cube("point", side_m) == col("part"), "left_semi"
            )
        )
        side_m /= 2
        octants = _summarize_cubes(points, side_m, witnesses).select(
            geo.cube("cube", 2), "cube", "content"
        )
        pairs = (
            unresolved.select(
                "left",
                "right",
                col("part_a").alias("whole_a"),
                col("part_b").alias("whole_b"),
            )
            .join(octants.toDF("whole_a", "part_a", "a"), "whole_a")
            .join(octants.toDF("whole_b", "part_b", "b"), "whole_b")
        )


def _with_component(cubes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each cube's connected `component`. Both cubes and components are identified by their lowest `sid`."""
    vertex_ids = cubes.select("cube", "sid")
    edges = links.join(vertex_ids.toDF("left", "one"), "left").join(
        vertex_ids.toDF("right", "other"), "right"
    )
    return with_component(
        cubes, "sid", connected_components(edges.select("one", "other"))
    )
