"""Read from and publish to a SQL database over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import urlparse

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when
from pyspark.sql.types import IntegralType

from sunledger.functions.numeric import finite_or_null
from sunledger.operators.merge import KEY_LIMIT
from sunledger.operators.rows import (
    with_parent_flag,
    filter_by_parent,
    lacking_parent,
    all_not_null,
    union_all,
)
from sunledger.runtime import checkpoint, run_concurrently, is_local, new_scratch_path
from sunledger.schemas import (
    BIGINT,
    COUNTRIES,
    DATE,
    DOUBLE,
    INT,
    MEASURE,
    SERIES,
    STORE_TABLES,
    SYSTEMS,
    TEXT,
    Table,
)
from sunledger.sources.store import Store

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.sunledger.jdbc."
WRITE_ATTEMPTS = 3

REFUSED_ROWS = Table(
    "refused_rows",
    {"table_name": TEXT, "pk": BIGINT, "reason": TEXT, "raw_values": TEXT},
    key=("table_name", "pk"),
)
NULLED_VALUES = Table(
    "nulled_values",
    {"table_name": TEXT, "pk": BIGINT, "column_name": TEXT, "value": DOUBLE},
    key=("table_name", "pk", "column_name"),
)

_SQL_TYPES = {
    BIGINT: "BIGINT",
    INT: "INTEGER",
    DOUBLE: "DOUBLE PRECISION",
    DATE: "DATE",
    MEASURE: "DECIMAL(18,6)",
}
_DEADLOCK_STATES = ("40001", "40P01")
_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of connections per table."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database at `spark.sunledger.jdbc.url`, if set, forwarding related settings such as `user`."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        max_connections = int(settings.pop("maxConnections", cls.max_connections))
        return cls(url, settings, max_connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new embedded Derby database for local experiments. Cluster executors can't connect to it."""
        if not is_local(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        path = urlparse(new_scratch_path(spark, "database")).path
        # Derby would otherwise write its log to the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(f"jdbc:derby:{path};create=true", max_connections=4)

    @property
    def holds_non_finite_numbers(self) -> bool:
        return self.url.startswith("jdbc:postgresql:")

    @property
    def text_type(self) -> str:
        """The SQL type for text of any length."""
        return (
            "CLOB"
            if self.url.startswith(("jdbc:derby:", "jdbc:db2:", "jdbc:h2:"))
            else "TEXT"
        )

    def options(self, **extra_options: object) -> dict[str, object]:
        return {**self.properties, "url": self.url, **extra_options}

    def execute(self, spark: SparkSession, sql: str) -> None:
        """Execute a SQL statement that Spark's JDBC reader and writer can't issue.

        Tables are written concurrently, so a deadlock may roll back the statement, in which case it is retried.
        """
        for attempts_left in reversed(range(WRITE_ATTEMPTS)):
            try:
                return self._execute_once(spark, sql)
            except Py4JJavaError as error:
                if (
                    not attempts_left
                    or _get_sql_state(spark, error) not in _DEADLOCK_STATES
                ):
                    raise

    def _execute_once(self, spark: SparkSession, sql: str) -> None:
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if driver_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                statement.execute(sql)


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str:
    is_sql_error = is_instance_of(
        spark.sparkContext._gateway, error.java_exception, "java.sql.SQLException"
    )
    return (error.java_exception.getSQLState() or "") if is_sql_error else ""


def has_table(spark: SparkSession, database: Database, name: str) -> bool:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a table name")
    try:
        database.execute(spark, f"SELECT 1 FROM {name} WHERE 1 = 0")
    except Py4JJavaError as error:
        # SQLSTATE class 42 is a syntax error or access rule violation, which here only the table can cause.
        if _get_sql_state(spark, error).startswith("42"):
            return False
        raise
    return True


def read_database_table(
    spark: SparkSession, database: Database, name: str
) -> DataFrame:
    """Read a full table using the schema reported by the database.

    The read is range-partitioned on `pk`, falling back to the first integer column, if any.
    """
    if not has_table(spark, database, name):
        raise ValueError(f"unknown database table {name!r}")
    df = _read_jdbc(spark, database, dbtable=name)
    integer_columns = [
        column.name for column in df.schema if isinstance(column.dataType, IntegralType)
    ]
    if not integer_columns:
        return df
    partition_column = next(
        (column for column in integer_columns if column.lower() == "pk"),
        integer_columns[0],
    )
    return _read_jdbc(
        spark,
        database,
        dbtable=name,
        **_get_partition_options(spark, database, name, partition_column),
    )


def get_max_stored_pk(spark: SparkSession, database: Database, table: Table) -> int:
    """Return a database table's pk high-water mark. New rows are assigned keys above it."""
    query = f'SELECT MAX("pk") AS highest FROM {table.name} WHERE "pk" < {KEY_LIMIT}'
    return max(_read_jdbc(spark, database, query=query).first()[0] or 0, 0)


@contextmanager
def reader_within(
    keys: DataFrame, database: Database, table: Table
) -> Iterator[Callable[[Table], DataFrame]]:
    """Yield a reader restricted to the sids in `keys`, from each sid's earliest to its latest period in `keys`.

    A staging table holds one row per sid, so the database can use its index for any number of sids. The reader
    accepts any table with these columns, and its DataFrames must be consumed before the context exits.
    """
    spark = keys.sparkSession
    period_column = table.period_column
    period_bounds = (
        [F.min(period_column).alias("earliest"), F.max(period_column).alias("latest")]
        if period_column
        else []
    )
    ranges_df = checkpoint(
        keys.filter(all_not_null(table.key))
        .groupBy("sid")
        .agg(F.max("sid").alias("pk"), *period_bounds)
    )
    period_filter = (
        f' AND held."{period_column}" BETWEEN wanted."earliest" AND wanted."latest"'
        if period_column
        else ""
    )
    ranges_table = Table(
        "wanted",
        {column.name: column.dataType for column in ranges_df.schema},
        key=("sid",),
    )
    with staged(ranges_df, database, ranges_table) as staging_name:
        partition_options = _get_partition_options(spark, database, staging_name, "sid")

        def read_matching_rows(source: Table) -> DataFrame:
            query = f'SELECT held.* FROM {staging_name} wanted JOIN {source.name} held ON held."sid" = wanted."sid"{period_filter}'
            return _read_jdbc(
                spark, database, dbtable=f"({query}) met", **partition_options
            ).select(*source.columns)

        yield read_matching_rows


def _read_jdbc(spark: SparkSession, database: Database, **options: object) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .options(**database.options(fetchsize=10_000, **options))
        .load()
    )


def _get_partition_options(
    spark: SparkSession, database: Database, name: str, column: str
) -> dict[str, object]:
    """Return the JDBC options that range-partition a read on `column` across the available connections."""
    query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {name}'
    lower_bound, upper_bound = _read_jdbc(spark, database, query=query).first()
    partition_options = {
        "partitionColumn": column,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
    }
    return (
        {}
        if lower_bound is None
        else {**partition_options, "numPartitions": database.max_connections}
    )


def create_table(
    spark: SparkSession, database: Database, table: Table, indexed: bool = True
) -> None:
    """Create a table and its constraints unless it exists. `indexed` indexes time series by system and period."""
    if has_table(spark, database, table.name):
        return
    not_null_columns = {"pk", *table.key, table.parent_column}
    definitions = [
        f'"{name}" {_SQL_TYPES.get(data_type, database.text_type)}{" NOT NULL" if name in not_null_columns else ""}'
        for name, data_type in table.columns.items()
    ]
    definitions.append('PRIMARY KEY ("pk")')
    if table.key == ("sid",):
        definitions.append('UNIQUE ("sid")')
    elif indexed and table.period_column:
        # This constraint includes pk, so it creates an index without rejecting any rows.
        definitions.append(f'UNIQUE ("sid", "{table.period_column}", "pk")')
    if table.parent:
        definitions.append(
            f'FOREIGN KEY ("{table.parent_column}") REFERENCES {table.parent.name} ("sid")'
        )
    database.execute(spark, f"CREATE TABLE {table.name} ({', '.join(definitions)})")


def _sanitize_for_database(
    rows: DataFrame, database: Database, table: Table
) -> DataFrame:
    """Select the table's columns, replacing NaN and infinity with null if the database doesn't support them."""
    if not database.holds_non_finite_numbers:
        rows = rows.withColumns(
            {
                name: finite_or_null(name)
                for name, data_type in table.columns.items()
                if data_type == DOUBLE
            }
        )
    return rows.select(*table.columns)


def insert_new_rows(
    rows: DataFrame,
    database: Database,
    table: Table,
    high_water_mark: int | None = None,
) -> None:
    """Insert rows whose pk isn't in the table. If all pks exceed `high_water_mark`, pass it to read only keys above it.

    Each task commits its rows in one transaction. If the executor is lost right after the commit, Spark's task
    retry hits a primary key violation. The write is then replanned with the rows that are still missing.
    """
    options = database.options(dbtable=table.name, isolationLevel="READ_COMMITTED")
    for attempts_left in reversed(range(WRITE_ATTEMPTS)):
        existing_df = read_database_table(rows.sparkSession, database, table.name)
        existing_df = (
            existing_df
            if high_water_mark is None
            else existing_df.filter(col("pk") > high_water_mark)
        )
        new_df = _sanitize_for_database(
            rows.join(existing_df, "pk", "left_anti"), database, table
        )
        sorted_df = new_df.repartitionByRange(
            database.max_connections, "pk"
        ).sortWithinPartitions("pk")
        try:
            sorted_df.write.format("jdbc").options(**options).mode("append").save()
            return
        except Py4JJavaError:
            if not attempts_left:
                raise
            log.warning(
                "writing %s failed; trying again with the rows that are still missing",
                table.name,
            )


def update_changed_rows(
    rows: DataFrame,
    database: Database,
    table: Table,
    existing_df: DataFrame | None = None,
) -> None:
    """Update database rows that differ from the input row with the same pk.

    Pass a copy of the existing rows as `existing_df` to avoid reading them from the database.
    """
    spark = rows.sparkSession
    existing_df = (
        read_database_table(spark, database, table.name)
        if existing_df is None
        else existing_df
    ).select(*table.columns)
    if existing_df.isEmpty():
        return
    changed_df = checkpoint(
        _sanitize_for_database(
            rows.join(existing_df, "pk", "left_semi"), database, table
        ).subtract(existing_df)
    )
    merge_rows(changed_df, database, table)


def merge_rows(rows: DataFrame, database: Database, table: Table) -> None:
    """Upsert materialized rows by pk, using a staging table and a single MERGE statement."""
    if rows.isEmpty():
        return
    assignments = ", ".join(
        f'"{name}" = source."{name}"'
        for name in table.columns
        if name not in ("pk", *table.key)
    )
    quoted_columns = [f'"{name}"' for name in table.columns]
    with staged(rows, database, table) as staging_name:
        database.execute(
            rows.sparkSession,
            f'MERGE INTO {table.name} target USING {staging_name} source ON target."pk" = source."pk" '
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)}) VALUES (source.{', source.'.join(quoted_columns)})",
        )


@contextmanager
def staged(rows: DataFrame, database: Database, table: Table) -> Iterator[str]:
    """Load rows into a new staging table with the schema of `table`, yield its name, and drop it on exit."""
    staging_table = replace(table, name=f"staged_{uuid.uuid4().hex}", parent=None)
    create_table(rows.sparkSession, database, staging_table, indexed=False)
    try:
        insert_new_rows(rows, database, staging_table)
        yield staging_table.name
    finally:
        database.execute(rows.sparkSession, f"DROP TABLE {staging_table.name}")


def write_tables(
    tables: Mapping[Table, DataFrame], database: Database, update: bool = True
) -> None:
    """Insert new rows into the six tables in dependency order. If `update` is set, also update changed rows."""
    spark = tables[COUNTRIES].sparkSession

    def write_table(table: Table) -> None:
        if update:
            update_changed_rows(tables[table], database, table)
        insert_new_rows(tables[table], database, table)

    for table in STORE_TABLES:
        create_table(spark, database, table)
    write_in_dependency_order(spark, write_table)


def write_in_dependency_order(
    spark: SparkSession, write: Callable[[Table], None]
) -> None:
    """Write each of the six tables after its parent. The four time series tables are written concurrently."""
    for table_group in ([COUNTRIES], [SYSTEMS], SERIES.values()):
        run_concurrently(spark, [partial(write, table) for table in table_group])


def split_by_referential_integrity(
    store: Store,
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return each table's rows that satisfy its foreign key, and the rejected rows as `REFUSED_ROWS`.

    The rejection reason is `missing_parent`, or `refused_parent` if the parent row was itself rejected.
    """
    valid_dfs = {COUNTRIES: store.read(COUNTRIES)}
    rejected_dfs = []
    for table in (SYSTEMS, *SERIES.values()):
        df = store.read(table)
        parent_df = valid_dfs[table.parent]
        valid_dfs[table] = filter_by_parent(df, table.parent_column, parent_df)
        rejected_dfs.append(
            _build_rejected_rows(
                lacking_parent(df, table.parent_column, parent_df),
                table,
                store.keys(table.parent),
            )
        )
    return valid_dfs, union_all(rejected_dfs)


def publish(store: Store, database: Database) -> dict[Table, DataFrame]:
    """Write the store's new and changed rows to a database, and return `REFUSED_ROWS` and `NULLED_VALUES`."""
    valid_dfs, rejected_df = split_by_referential_integrity(store)
    write_tables(valid_dfs, database)
    return {
        REFUSED_ROWS: rejected_df,
        NULLED_VALUES: _find_non_finite_values(valid_dfs[SYSTEMS], database),
    }


def _find_non_finite_values(systems: DataFrame, database: Database) -> DataFrame:
    """Return the non-finite values that `_sanitize_for_database` sets to null. Only systems have double columns."""
    double_columns = [
        name for name, data_type in SYSTEMS.columns.items() if data_type == DOUBLE
    ]
    values_df = systems.withColumn("table_name", lit(SYSTEMS.name))
    values_df = values_df.unpivot(
        ["table_name", "pk"], double_columns, "column_name", "value"
    )
    is_non_finite = col("value").isNotNull() & finite_or_null("value").isNull()
    return values_df.filter(is_non_finite & lit(not database.holds_non_finite_numbers))


def _build_rejected_rows(
    rows: DataFrame, table: Table, parent_keys_df: DataFrame
) -> DataFrame:
    return with_parent_flag(
        rows, table.parent_column, parent_keys_df, "has_parent"
    ).select(
        lit(table.name).alias("table_name"),
        "pk",
        when(col("has_parent"), "refused_parent")
        .otherwise("missing_parent")
        .alias("reason"),
        to_json(struct(*table.columns)).alias("raw_values"),
    )
