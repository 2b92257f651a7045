"""Test that nearest-neighbour search and clustering are exact on dense data without an all-pairs comparison."""

import math
import random

import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from sunledger.operators import neighbours, sites
from sunledger.operators.yield_service import Region
from sunledger.queries import places, places_sql
from sunledger.schemas import SYSTEMS
from sunledger.sources.store import read_table
from tests.tables import assert_matches_sql, assert_same_rows, open_duckdb, write_tables

DEGREES_PER_KM = 180 / math.pi / 6371


def generate_dense_locations():
    rng = random.Random(11)

    def make_cluster(latitude, longitude, stddev, count):
        return [
            (
                rng.gauss(latitude, stddev),
                (rng.gauss(longitude, stddev) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    def make_ring(radius_km, count):
        angles = [2 * math.pi * step / count for step in range(count)]
        return [
            (
                radius_km * DEGREES_PER_KM * math.sin(a),
                50 + radius_km * DEGREES_PER_KM * math.cos(a),
            )
            for a in angles
        ]

    return [
        *make_cluster(48, 11, 0.01, 150),
        *make_cluster(48, 11, 0.15, 250),
        *make_cluster(-17, 180, 0.03, 120),
        *make_cluster(30, 30, 1e-5, 60),
        *make_cluster(31, 31, 1e-9, 40),
        *make_cluster(32, 32, 2e-6, 400),
        *[(48.0, 11.0)] * 30,
        *[(90 - rng.random() / 20, rng.uniform(-180, 180)) for _ in range(40)],
        # Concentric rings with gaps just above and just below the clustering distance threshold.
        *make_ring(0.3, 60),
        *make_ring(2.31, 90),
        *make_ring(4.3095, 90),
        # A chain of points spanning several tiles.
        *[(step * 1.9 * DEGREES_PER_KM, -90.0) for step in range(-90, 90)],
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    locations = generate_dense_locations()
    random.Random(2).shuffle(locations)
    systems = [
        {
            "sid": sid,
            "pk": sid,
            "country_sid": sid % 3,
            "latitude": latitude,
            "longitude": longitude,
            "size_w": 500.0 * (sid % 5),
        }
        for sid, (latitude, longitude) in enumerate(locations)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), solar_systems=systems)


@pytest.mark.parametrize("slice_rows", [40, 10**6])
def test_nearest_neighbours_are_exact(spark, crowded_dir, slice_rows):
    nearest_df = neighbours.nearest(
        read_table(spark, crowded_dir, SYSTEMS), slice_rows=slice_rows
    )
    assert_matches_sql(nearest_df, open_duckdb(crowded_dir), places_sql.NEAREST_SYSTEMS)


@pytest.mark.parametrize("witnesses", [2, sites.MAX_SAMPLE_POINTS])
def test_clusters_are_exact(spark, crowded_dir, witnesses):
    clusters_df = sites.cluster_sites(
        read_table(spark, crowded_dir, SYSTEMS), witnesses=witnesses
    )
    assert_matches_sql(clusters_df, open_duckdb(crowded_dir), places_sql.SITE_CLUSTERS)


def test_large_grid_avoids_all_pairs_comparison(spark):
    """An all-pairs comparison on this square grid of 90,000 systems, 11 m apart, would produce eight billion pairs."""
    side = 300
    grid_df = spark.range(side * side).select(
        col("id").alias("sid"),
        (floor(col("id") / side) * 1e-4).alias("latitude"),
        (10 + col("id") % side * 1e-4).alias("longitude"),
        lit(1000.0).alias("size_w"),
    )
    distance_counts = dict(
        neighbours.nearest(grid_df).groupBy("distance_m").count().collect()
    )
    assert (
        distance_counts[11] == 4 * side * (side - 1)
        and sum(distance_counts.values()) == 5 * side * side
    )
    assert_same_rows(
        sites.cluster_sites(grid_df).drop("sid").distinct(),
        [(0, side * side, float(side * side))],
    )


@pytest.mark.parametrize(("gap_m", "sizes"), [(2000.5005, [40, 40]), (2000.4995, [80])])
def test_dense_clusters_merge_only_within_distance_threshold(spark, gap_m, sizes):
    points = [
        (sid, sid % 40 * 1e-13, 10 + sid // 40 * gap_m / 1000 * DEGREES_PER_KM, 1000.0)
        for sid in range(80)
    ]
    clusters_df = sites.cluster_sites(
        spark.createDataFrame(points, ["sid", "latitude", "longitude", "size_w"])
    )
    assert [
        row.cluster_size for row in clusters_df.drop("sid").distinct().collect()
    ] == sizes


def test_near_duplicate_points_avoid_all_pairs_comparison(spark):
    jitter = pmod(xxhash64("id"), lit(10**6)) * 1e-13
    points_df = spark.range(50_000).select(
        col("id").alias("sid"), (48 + jitter).alias("latitude")
    )
    nearest_df = neighbours.nearest(
        points_df.withColumn("longitude", lit(11.0))
    ).filter("sid > 4")
    assert_same_rows(
        nearest_df.groupBy("position", "neighbour_sid").count(),
        [(sid + 1, sid, 49_995) for sid in range(5)],
    )


def test_assign_radiation_source_accepts_custom_regions(spark, odd_dir):
    regions = [
        Region("north", (-180, 180), (60, 90)),
        Region("east", (0, 180), (-90, 90)),
    ]
    source_by_sid = dict(
        places.assign_radiation_source(spark, odd_dir, regions)
        .drop("corrected_source")
        .collect()
    )
    assert [source_by_sid[sid] for sid in (32, 33, 34, 38)] == [
        None,
        "pvgis-era5",
        "east",
        "north",
    ]
