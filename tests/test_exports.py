"""Round-trip tests for CSV files, text files and a SQL database."""

import datetime
import math
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote

import pytest
from py4j.protocol import Py4JJavaError
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit
from sunledger.schemas import COUNTRIES, DAILY, STORE_TABLES, SYSTEMS
from sunledger.sources import country_list, csv_export, database
from sunledger.sources.store import Store
from tests.brute_force import Crawl
from tests.tables import assert_same_rows, read_rows, write_tables


def test_csv_round_trips_after_repeated_export(spark, odd_dir, tmp_path):
    csv_export.export_csv(Store(spark, odd_dir), str(tmp_path / "new" / "csv"))
    export_dir = Path(
        csv_export.export_csv(Store(spark, odd_dir), str(tmp_path / "new" / "csv"))
    )
    for table in STORE_TABLES:
        exported_df = csv_export.read_csv_export(spark, str(export_dir.parent), table)
        assert_same_rows(exported_df.drop("country"), read_rows(odd_dir, table.name))
    partition_dir = export_dir / "countries" / "country=ö east%2Fwest"
    assert sorted(next(partition_dir.glob("*.csv")).read_text().splitlines()) == [
        "7,93,Ö East/West",
        "8,92,ö east/west",
        "sid,pk,country_name",
    ]


def test_partition_dir_uses_full_country_name_when_it_fits(spark, tmp_path):
    names = ["a" * 81, "b" * 247, "c/" * 61 + "ccc", "d" * 248, "e/" * 62]
    countries = [
        {"sid": sid, "pk": sid, "country_name": name} for sid, name in enumerate(names)
    ]
    export_dir = csv_export.export_csv(
        Store(spark, write_tables(tmp_path, countries=countries)), str(tmp_path / "csv")
    )
    partition_values = sorted(
        unquote(path.name).removeprefix("country=")
        for path in Path(export_dir).glob("countries/*=*")
    )
    assert partition_values[:3] == names[:3]
    exported_df = csv_export.read_csv_export(spark, str(tmp_path / "csv"), COUNTRIES)
    assert_same_rows(exported_df.select("sid", "country"), enumerate(names))


def test_country_list_keeps_last_line_per_name_across_partitions(spark, tmp_path):
    path = tmp_path / "countries.txt"
    path.write_bytes(
        "".join(f"Land {line_no % 3}:{line_no}\r\n" for line_no in range(3000)).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    expected = [
        (f"Land {line_no % 3}", str(line_no), line_no) for line_no in range(2997, 3000)
    ]
    assert_same_rows(country_list.read_country_list(session, str(path)), expected)


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    """Seed an embedded database with stale rows to simulate an interrupted write, then publish to it twice."""
    store = Store(spark, odd_dir)
    target = database.Database.embedded(spark)
    database.create_table(spark, target, COUNTRIES)
    stale_df = store.read(COUNTRIES).filter("sid < 9").replace("Nullland", "Oldland")
    database.insert_new_rows(stale_df, target, COUNTRIES)
    database.publish(store, target)
    return target, database.publish(store, target)


def test_publish_is_idempotent_and_reports_rejected_rows_and_nulled_values(
    spark, odd_dir, published
):
    target, reports = published
    rejected = {
        (row.table_name, row.pk): row.reason
        for row in reports[database.REFUSED_ROWS].collect()
    }
    assert set(rejected.values()) == {"missing_parent", "refused_parent"}
    nulled_values = []
    for table in STORE_TABLES:
        published_df = database.read_database_table(spark, target, table.name)
        assert published_df.dtypes == Store(spark, odd_dir).read(table).dtypes
        expected = [
            row
            for row in read_rows(odd_dir, table.name)
            if (table.name, row["pk"]) not in rejected
        ]
        for row in expected:
            for name in [
                name
                for name, value in row.items()
                if isinstance(value, float) and not math.isfinite(value)
            ]:
                nulled_values.append((table.name, row["pk"], name, row[name]))
                row[name] = None
        assert_same_rows(published_df, expected)
    assert nulled_values
    assert_same_rows(reports[database.NULLED_VALUES], nulled_values)


@pytest.mark.parametrize(("table", "sid"), [(SYSTEMS, 0), (DAILY, 12345)])
def test_database_enforces_key_constraints(spark, odd_dir, published, table, sid):
    invalid_df = (
        Store(spark, odd_dir)
        .read(table)
        .limit(1)
        .withColumns({"pk": lit(10**10), "sid": lit(sid).cast("long")})
    )
    with pytest.raises(Py4JJavaError, match="constraint"):
        database.insert_new_rows(invalid_df, published[0], table)


def test_insert_is_replanned_after_conflict_with_rows_from_lost_task(
    spark, odd_dir, published
):
    target = published[0]
    countries_df = Store(spark, odd_dir).read(COUNTRIES)
    published_df = database.read_database_table(spark, target, COUNTRIES.name)
    # The first attempt sees no existing rows, simulating a task that committed and was then lost.
    with patch.object(
        database,
        "read_database_table",
        side_effect=[published_df.limit(0), published_df],
    ) as mock_read:
        database.insert_new_rows(countries_df, target, COUNTRIES)
    assert mock_read.call_count == 2
    assert_same_rows(published_df, countries_df.collect())


def test_reads_undeclared_database_table_by_name(spark, published):
    target, _ = published
    target.execute(spark, "CREATE TABLE notes (note VARCHAR(9), stars INT)")
    target.execute(
        spark, "INSERT INTO notes VALUES ('a', -5), ('b', NULL), ('b', 900), ('b', 900)"
    )
    notes_df = database.read_database_table(spark, target, "notes")
    assert notes_df.dtypes == [("NOTE", "string"), ("STARS", "int")]
    assert notes_df.rdd.getNumPartitions() > 1
    assert_same_rows(notes_df, [("a", -5), ("b", None), ("b", 900), ("b", 900)])


@pytest.mark.parametrize(
    "name", ["hourly_generation", "countries; DROP TABLE countries"]
)
def test_unknown_database_table_raises(spark, published, name):
    with pytest.raises(ValueError, match="table"):
        database.read_database_table(spark, published[0], name)


def test_reads_connection_settings_from_session_config(spark):
    session = spark.newSession()
    assert database.Database.from_settings(session) is None
    # These are dummy credentials.
    settings = {
        "url": "jdbc:postgresql://db.example/solar",
        "password": "sesame",
        "maxConnections": "3",
    }
    for name, value in settings.items():
        session.conf.set(database.SETTINGS_PREFIX + name, value)
    target = database.Database.from_settings(session)
    assert target == database.Database(
        "jdbc:postgresql://db.example/solar", {"password": "sesame"}, 3
    )
    assert "sesame" not in repr(target)


def test_statement_is_retried_only_on_deadlock(spark):
    # Simulate a deadlock (SQLSTATE 40001) followed by a unique constraint violation (23505).
    errors = [
        Py4JJavaError("failed", spark._jvm.java.sql.SQLException("", state))
        for state in ("40001", "23505")
    ]
    with patch.object(
        database.Database, "_execute_once", side_effect=errors
    ), pytest.raises(Py4JJavaError) as exc_info:
        database.Database("jdbc:none").execute(spark, "DROP TABLE staged")
    assert exc_info.value is errors[1]
