"""Tests for country areas and the fleet generation estimate, which both use one-degree grid cells."""

import datetime
import math
import random

from sunledger.operators.areas import join_containing_areas, build_area_hulls
from sunledger.queries import places, places_sql, reports
from tests.tables import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    physical_plan,
    write_tables,
)

POINTS_SCHEMA = "name string, longitude double, latitude double"


def test_misplaced_systems_matches_reference_sql_on_random_locations(spark, tmp_path):
    rng, systems = random.Random(1), []
    for country, (x, y) in enumerate(
        [(179, 10), (-178, 12), (0, 0), (3, 2), (40, 86), (170, 5), (-90, -88)]
    ):
        clusters = [
            (x + rng.randint(-6, 6), y + rng.randint(-4, 4)) for _ in range(5)
        ] + [(x + 180, y)] * (country == 5)
        points = [
            (lon + rng.random(), lat + rng.random())
            for lon, lat in rng.choices(clusters, k=120)
        ]
        points += [
            (x + rng.randint(-40, 40) / 4, y + rng.randint(-30, 30) / 4)
            for _ in range(60)
        ]
        systems += [(country, (lon + 180) % 360 - 180, lat) for lon, lat in points]
    systems += [
        (9, lon, lat_step / 3)
        for lon in (180.0, -180.0, 0.1, 5 / 3)
        for lat_step in range(-20, 60, 4)
    ]
    rows = [
        dict(zip(("sid", "country_sid", "longitude", "latitude"), (sid, *row)))
        for sid, row in enumerate(systems)
    ]
    result_df = places.misplaced_systems(
        spark, write_tables(tmp_path, solar_systems=rows)
    )
    assert_matches_sql(result_df, open_duckdb(tmp_path), places_sql.MISPLACED_SYSTEMS)
    assert len({(row.status, row.other_count > 0) for row in result_df.collect()}) == 6
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "NestedLoop" not in physical_plan(result_df)


def held(spark, area_points, query_points):
    areas_df = build_area_hulls(
        spark.createDataFrame(
            [("land", *point) for point in area_points], POINTS_SCHEMA
        ),
        "name",
    )
    points_df = spark.createDataFrame(
        [("", *point) for point in query_points], POINTS_SCHEMA
    ).drop("name")
    return {
        (row.longitude, row.latitude)
        for row in join_containing_areas(points_df, areas_df).collect()
    }


def test_area_includes_boundary_and_excludes_next_double(spark):
    # The hull spans (-1, -1) to (12, 12). Its diagonal edges are y = x + 3 and y = x - 3.
    inside = {
        (-1.0, -1.0),
        (12.0, 12.0),
        (12.0, 9.0),
        (4.25, 7.25),
        (7.25, 4.25),
        (0.2, math.nextafter(3.2, 0)),
    }
    outside = {
        (math.nextafter(12, 13), 10.0),
        (4.25, math.nextafter(7.25, 8)),
        (0.2, 3.2),
        (0.1, 3.1),
        (-1.0, 12.0),
    }
    assert held(spark, [(0.5, 0.5), (10.5, 10.5)] * 3, inside | outside) == inside


def test_area_crosses_antimeridian_and_excludes_outliers(spark):
    inside = {(180.0, 5.0), (-180.0, 5.0), (178.0, 4.0), (-177.0, 7.0)}
    area_points = [(179.5, 5.5)] * 40 + [(-178.5, 5.5)] * 20 + [(20.5, 5.5)] * 3
    assert (
        held(
            spark,
            area_points,
            inside | {(0.0, 5.0), (20.5, 5.5), (-176.9, 5.0), (177.9, 5.0)},
        )
        == inside
    )


def test_non_reporting_systems_use_cell_yield_with_country_fallback(spark, tmp_path):
    def make_system(sid, size_w, latitude, installation_date=None):
        location = {"latitude": latitude, "longitude": 5.0}
        return {
            "sid": sid,
            "country_sid": 7,
            "size_w": size_w,
            "installation_date": installation_date,
            **location,
        }

    systems = [
        make_system(1, 4600.0, 1.1),
        make_system(2, 5400.0, 2.1, "02/06/22"),
        make_system(3, 2000.0, 1.9, "01/06/22"),
    ]
    systems += [
        make_system(4, 1000.0, None),
        make_system(5, 9000.0, 1.5, "02/06/22"),
        make_system(6, 0.0, 1.5),
        make_system(7, 500.0, 2.0),
    ]
    systems += [
        make_system(8, 1e300, 1.0) | {"country_sid": 8},
        make_system(9, 0.001, 1.0) | {"country_sid": 8},
    ]
    day = datetime.date(2022, 6, 1)
    readings = {1: 55.2, 2: 10.8, 6: 1, 7: 6.000001, 8: 0}
    daily_rows = [
        {"pk": sid, "sid": sid, "gen_date": day, "generated_kwh": kwh}
        for sid, kwh in readings.items()
    ]
    data_dir = write_tables(
        tmp_path, solar_systems=systems, daily_generation=daily_rows
    )
    result_df = reports.estimate_fleet_generation(spark, data_dir)
    assert_same_rows(
        result_df,
        [
            (7, day, 2, 66.0, 3, 3.5, 66 + 2 * 12 + 6.6 + 0.5 * 2),
            (8, day, 1, 0.0, 1, 1e-6, 0.0),
        ],
    )
