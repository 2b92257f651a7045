"""Find each system's nearest neighbours and compare its yield with theirs.

Comparing all pairs of systems within range is quadratic in dense areas. Instead, the search runs once
per distinct location: it computes a radius guaranteed to contain enough neighbours, then probes only
the few surrounding grid cells of about that size. The work per location adapts to the local density,
and the result is exact.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    dayofmonth,
    explode,
    first,
    floor,
    get,
    lag,
    least,
    lit,
    log2,
    map_from_entries,
    month,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    year,
)

from sunledger.functions import geo
from sunledger.operators.ordered import SLICE_ROWS, SlicedGroups
from sunledger.operators.rows import (
    join_skewed_to_aggregate,
    alias_columns,
    find_oversized_groups,
    top_n_per_group,
)
from sunledger.runtime import materialize, repartition_if_small

NUM_NEIGHBOURS = 5
MAX_DISTANCE_M = 25_000

_LOCATION_KEY = ["latitude", "longitude"]

# Locations whose Z-order values differ only in this many low bits share a block of about 1.4 degrees.
_BLOCK_BITS = 40

# Distances within a grid cell of this size round to 0. A cell is dense if it has more than this many locations.
_DENSE_CELL_SIDE_M = 0.25
_DENSE_CELL_LOCATIONS = 32


def nearest(
    systems_df: DataFrame,
    n_neighbours: int = NUM_NEIGHBOURS,
    max_distance_m: int = MAX_DISTANCE_M,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return up to `n_neighbours` rows per located system, with `sid`, `position`, `neighbour_sid` and `distance_m`.

    Distances are in whole metres, and ties are broken by ascending sid.
    """
    located_df = systems_df.filter(geo.has_valid_location()).select(
        "sid", *_LOCATION_KEY
    )
    # Fetch one extra candidate per location, because a system is excluded from its own neighbours.
    n_candidates = n_neighbours + 1
    locations_df = materialize(
        _with_search_radius(
            _get_distinct_locations(located_df, n_candidates),
            n_candidates,
            max_distance_m,
            slice_rows,
        ),
        "spots",
    )
    candidates_df = _find_candidate_neighbours(
        locations_df, n_candidates, max_distance_m
    )
    closest_df = (
        top_n_per_group(
            candidates_df, _LOCATION_KEY, ["distance_m", "neighbour_sid"], n_candidates
        )
        .groupBy(*_LOCATION_KEY)
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_sid"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda entry: entry["neighbour_sid"] != col("sid")),
        1,
        n_neighbours,
    )
    return (
        join_skewed_to_aggregate(located_df, closest_df, _LOCATION_KEY)
        .select("sid", posexplode(neighbours).alias("index", "entry"))
        .select(
            "sid",
            (col("index") + 1).alias("position"),
            "entry.neighbour_sid",
            "entry.distance_m",
        )
    )


def _get_distinct_locations(located_df: DataFrame, n_candidates: int) -> DataFrame:
    """Return distinct locations with their lowest `sids`. Ties break by sid, so no other system there can be a neighbour."""
    lowest_sids_df = top_n_per_group(located_df, _LOCATION_KEY, ["sid"], n_candidates)
    return (
        lowest_sids_df.groupBy(*_LOCATION_KEY)
        .agg(collect_list("sid").alias("sids"))
        .withColumn("point", geo.point())
    )


def _with_search_radius(
    locations_df: DataFrame, n_candidates: int, max_distance_m: int, slice_rows: int
) -> DataFrame:
    """Add `radius_m`, an upper bound on the distance to the nearest neighbours.

    Any `n_candidates` locations give a valid bound; those adjacent in Z-order give a tight one.
    """
    z_order_df = locations_df.withColumn("z_order", geo.z_order()).withColumn(
        "block", shiftright("z_order", _BLOCK_BITS)
    )
    sliced = SlicedGroups(
        z_order_df, ["block"], ["z_order", *_LOCATION_KEY], slice_rows
    )
    offsets = range(-n_candidates, n_candidates + 1)
    adjacent_points = {
        f"spot_{index}": lag("point", offset).over(sliced.within_slice)
        for index, offset in enumerate(offsets)
    }
    chord_distances = array(
        *[
            coalesce(geo.chord_distance_m("point", column), lit(math.inf))
            for column in adjacent_points
        ]
    )
    kth_distance = geo.chord_to_arc_m(
        get(sort_array(chord_distances), n_candidates - 1)
    )
    radius = least(
        kth_distance, when(size("sids") == n_candidates, 0), lit(max_distance_m)
    )
    return sliced.rows.withColumns(adjacent_points).select(
        *_LOCATION_KEY, "point", "sids", radius.alias("radius_m")
    )


def _find_candidate_neighbours(
    locations_df: DataFrame, n_candidates: int, max_distance_m: int
) -> DataFrame:
    """Return a superset of each location's nearest systems, as `neighbour_sid` and `distance_m`.

    Candidates in a dense cell cannot be pruned by radius, but can be by sid: none above the cell's
    `n_candidates` lowest sids is needed. Each dense cell therefore runs one search for all its
    locations and filters the result by that bound.
    """
    gridded_df = locations_df.withColumn("crowd", geo.cube("point", _DENSE_CELL_SIDE_M))
    dense_cells_df = find_oversized_groups(
        gridded_df.filter(col("radius_m") == 0),
        ["crowd"],
        max(_DENSE_CELL_LOCATIONS, n_candidates),
    )
    columns = [*_LOCATION_KEY, "distance_m", "neighbour_sid"]
    if dense_cells_df.isEmpty():
        return _search_within_radius(
            repartition_if_small(locations_df, *_LOCATION_KEY),
            locations_df,
            max_distance_m,
        ).select(*columns)
    dense_cells_df = materialize(dense_cells_df, "crowds")
    dense_locations_df = gridded_df.join(dense_cells_df, "crowd", "left_semi")
    lowest_sids_df = top_n_per_group(
        dense_locations_df.select("crowd", "point", explode("sids").alias("sid")),
        ["crowd"],
        ["sid"],
        n_candidates,
    )
    representatives_df = lowest_sids_df.filter(
        col("position") == n_candidates
    ).withColumn("radius_m", lit(1))
    cell_candidates_df = _search_within_radius(
        representatives_df, locations_df, 1
    ).filter(col("neighbour_sid") <= col("sid"))
    dense_candidates_df = dense_locations_df.join(
        cell_candidates_df.select("crowd", "other", "neighbour_sid"), "crowd"
    )
    dense_candidates_df = dense_candidates_df.withColumn(
        "distance_m", geo.distance_m("point", "other")
    )
    sparse_candidates_df = _search_within_radius(
        gridded_df.join(dense_cells_df, "crowd", "left_anti"),
        locations_df,
        max_distance_m,
    )
    return dense_candidates_df.select(*columns).union(
        sparse_candidates_df.select(*columns)
    )


def _search_within_radius(
    centres_df: DataFrame, locations_df: DataFrame, max_radius_m: int
) -> DataFrame:
    """Join each centre to every `neighbour_sid` within `radius_m` of its `point`.

    Also adds the neighbour's point, as `other`, and `distance_m`.
    """
    padded_radius = col("radius_m") + geo.ROUNDING_MARGIN_M
    cell_side = F.pow(lit(2.0), "level")
    # Use the finest grid whose cell side is at least the search diameter, so a sphere spans at most two cells per axis.
    probes_df = centres_df.drop("sids").withColumn(
        "level", ceil(log2(2 * padded_radius)).cast("int")
    )
    for axis in geo.AXES:
        min_cell, max_cell = (
            floor((col("point")[axis] + offset) / cell_side).cast("int")
            for offset in (-padded_radius, padded_radius)
        )
        probes_df = probes_df.withColumn(axis, explode(sequence(min_cell, max_cell)))
    max_level = math.ceil(math.log2(2 * (max_radius_m + geo.ROUNDING_MARGIN_M)))
    targets_df = (
        locations_df.select(
            col("point").alias("other"),
            "sids",
            explode(lit([*range(1, max_level + 1)])).alias("level"),
        )
        .withColumn("cube", geo.cube("other", cell_side))
        .select("other", "sids", "level", "cube.*")
    )
    # Force a sort-merge join: Spark underestimates both sides after the explodes and might otherwise broadcast one.
    return (
        probes_df.join(targets_df.hint("merge"), ["level", *geo.AXES])
        .withColumn("distance_m", geo.distance_m("point", "other"))
        .filter(col("distance_m") <= col("radius_m"))
        .withColumn("neighbour_sid", explode("sids"))
    )


def _with_peer_median(
    daily_df: DataFrame, neighbours_df: DataFrame, n_neighbours: int
) -> DataFrame:
    """Return each daily reading as `sid`, `month` and `efficiency`, with that day's `peer_count` and `peer_median`.

    Readings are packed into monthly maps before the join, so about 30 times fewer rows are shuffled.
    """
    reading = struct(dayofmonth("gen_date"), "efficiency_kwh_per_kw")
    monthly_readings_df = (
        daily_df.filter(col("efficiency_kwh_per_kw") >= 0)
        .groupBy(col("sid").alias("source"), trunc("gen_date", "month").alias("month"))
        .agg(map_from_entries(collect_list(reading)).alias("readings"))
    )
    # Add the system's own sid to its first neighbour's row, so the same join fetches its own readings.
    source_sids = when(col("position") == 1, array("neighbour_sid", "sid")).otherwise(
        array("neighbour_sid")
    )
    is_own = col("source") == col("sid")
    readings_df = (
        join_skewed_to_aggregate(
            neighbours_df.select("sid", explode(source_sids).alias("source")),
            monthly_readings_df,
            "source",
        )
        .groupBy("sid", "month")
        .agg(
            first(when(is_own, col("readings")), ignorenulls=True).alias("own"),
            collect_list(when(~is_own, col("readings"))).alias("peers"),
        )
    )
    peer_readings = array(
        *[
            try_element_at(get("peers", index), col("day"))
            for index in range(n_neighbours)
        ]
    )
    peer_count = sum(
        get("falling", index).isNotNull().cast("int") for index in range(n_neighbours)
    )
    upper_median, lower_median = (
        get("falling", shiftright(col("peer_count") - offset, 1)) for offset in (1, 0)
    )
    return (
        readings_df.select(
            "sid", "month", "peers", explode("own").alias("day", "efficiency")
        )
        .withColumn("falling", sort_array(peer_readings, asc=False))
        .withColumn("peer_count", peer_count)
        .select(
            "sid",
            "month",
            "efficiency",
            "peer_count",
            ((upper_median + lower_median) * Decimal("0.5")).alias("peer_median"),
        )
    )


def compute_peer_underperformance(
    daily_df: DataFrame,
    systems_df: DataFrame,
    n_neighbours: int = NUM_NEIGHBOURS,
    min_peers: int = 2,
) -> DataFrame:
    """Compare live daily yield with the peer median per system and month, and count days below half that median."""
    is_comparable = (col("peer_count") >= min_peers) & (col("peer_median") > 0)
    efficiency = when(is_comparable, col("efficiency"))
    peer_median = when(is_comparable, col("peer_median"))
    aggregates = {
        "days_compared": count_if(is_comparable),
        "low_days": count_if(efficiency * 2 < peer_median),
        "peer_ratio": try_divide(
            F.sum(efficiency).cast("double"), F.sum(peer_median).cast("double")
        ),
    }
    return (
        _with_peer_median(daily_df, nearest(systems_df, n_neighbours), n_neighbours)
        .groupBy("sid", "month")
        .agg(*alias_columns(aggregates))
        .filter(col("days_compared") > 0)
        .select(
            "sid",
            year("month").alias("gen_year"),
            month("month").alias("gen_month"),
            *aggregates,
        )
    )
