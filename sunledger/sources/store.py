"""Parquet storage for declared tables under a single root directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, desc, lit, year

from sunledger.operators import merge
from sunledger.operators.overlay import apply_changes
from sunledger.operators.rows import first_per_key, deduplicate_by_natural_key
from sunledger.runtime import run_concurrently
from sunledger.schemas import BIGINT, INT, REMOVED, STORE_TABLES, Table, declared
from sunledger.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, NumberedFolder
from sunledger.sources.scopes import YEAR, Scope

SNAPSHOT = "snapshot"
CHANGES = "changes"

# Column returned by `Store.live` and `Store.history` with the table version in which each row was written.
WRITE_NO = "write_no"

_HIGHEST_PK = "highest_pk"


class Store:
    """A directory of merge-on-read tables that support upserts without full rewrites.

    Parquet has no MERGE, and overwriting a table in place loses data if the job fails. Each table is
    therefore stored as its latest snapshot plus subsequent change sets, one directory per version::

        daily_generation/snapshot=1/year=2021/
        daily_generation/snapshot=1/year=2022/
        daily_generation/changes=2/year=2022/

    A plain `daily_generation.parquet` serves as the initial snapshot, so any directory of Parquet
    tables can be opened as a store. Files are never deleted. Each table supports one writer at a time.

    After every `compaction_interval` change sets, a table is compacted if its change sets total at least
    half the snapshot's size. This bounds write amplification.
    """

    def __init__(
        self, spark: SparkSession, location: str, compaction_interval: int = 16
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.compaction_interval = compaction_interval

    def exists(self, table: Table | str) -> bool:
        return bool(self.writes(table))

    def is_empty(self, table: Table | str) -> bool:
        """Return whether the table is missing or has no rows."""
        return (
            not self.exists(table)
            or (self.live if declared(table).removable else self.history)(
                table
            ).isEmpty()
        )

    def change_sets(self, table: Table | str) -> int:
        """Return the number of change sets written since the latest snapshot."""
        return len(self.writes(table)[1:])

    def writes(self, table: Table | str) -> list[NumberedFolder]:
        """Return the latest snapshot and subsequent change sets, or an empty list if the table is missing."""
        table = declared(table)
        table_dir = self._home(table)
        folders = table_dir.finished()
        snapshot_indices = [
            index for index, folder in enumerate(folders) if folder.label == SNAPSHOT
        ]
        if snapshot_indices:
            return folders[snapshot_indices[-1] :]
        if Folder(self.spark, self.location).matching(f"{table.name}.parquet"):
            return [NumberedFolder(0, SNAPSHOT, f"{table_dir.path}.parquet"), *folders]
        return []

    def notes(self, table: Table | str) -> dict[str, int]:
        """Return the metadata committed with the table's latest write."""
        folders = self.writes(table)
        return self._home(declared(table)).notes(folders[-1]) if folders else {}

    def highest_pk(self, table: Table | str) -> int:
        """Return the surrogate key high-water mark from commit metadata. Only externally written tables need a scan."""
        table = declared(table)
        recorded_pk = self.notes(table).get(_HIGHEST_PK) if self.exists(table) else 0
        return (
            merge.highest_pk(self.history(table))
            if recorded_pk is None
            else recorded_pk
        )

    def create(self, tables: Iterable[Table] = STORE_TABLES) -> Store:
        """Create an empty table for each of `tables` that does not exist yet."""
        return self._add_missing(tables, partial(empty_table, self.spark))

    def copy_from(self, source: Store, tables: Iterable[Table] = STORE_TABLES) -> Store:
        """Copy each of `tables` that exists in `source` but not in this store."""
        return self._add_missing(
            filter(source.exists, tables), partial(source.read, with_origins=True)
        )

    def read(
        self, table: Table | str, with_origins: bool = False, within: Scope = ()
    ) -> DataFrame:
        """Read a table's current rows with its declared schema, optionally filtered by `within`."""
        table = declared(table)
        df, changes_df = self._snapshot_and_changes(table, within)
        if changes_df is not None:
            latest_df = first_per_key(changes_df, table.row_key, desc(WRITE_NO))
            df = df.join(changes_df, list(table.row_key), "left_anti").unionByName(
                latest_df
            )
        return _exclude_tombstones(table, df).select(
            *(table.stored_schema.names if with_origins else table.columns)
        )

    def live(self, table: Table | str, within: Scope = ()) -> DataFrame:
        """Return the live row (the upsert target) for each natural key, with its origin columns and `write_no`."""
        table = declared(table)
        return _exclude_tombstones(
            table, self._only_live(table, self.history(table, within))
        )

    def live_measures(
        self, table: Table | str, *measures: str, within: Scope = ()
    ) -> DataFrame:
        """Return the keys and the given measures for the live rows of a time series table."""
        table = declared(table)
        return self._only_live(
            table,
            self.history(table, within).select("pk", *table.key, *measures, WRITE_NO),
        )

    def live_by_system(
        self, table: Table | str, *measures: str, within: Scope = ()
    ) -> DataFrame:
        """Return `live_measures` partitioned by `sid`, so per-system windows, aggregations and joins share a shuffle.

        Rows are deduplicated first, which limits skew: each system has at most one row per period.
        """
        return self.live_measures(table, *measures, within=within).repartition("sid")

    def history(self, table: Table | str, within: Scope = ()) -> DataFrame:
        """Return a table's rows, including superseded versions. Useful for cheap key existence checks."""
        return self.history_by_year(table, within).drop(YEAR)

    def history_by_year(self, table: Table | str, within: Scope = ()) -> DataFrame:
        """Return `history`, keeping `YEAR` for tables with a period column so later filters can prune partitions."""
        snapshot_df, changes_df = self._snapshot_and_changes(declared(table), within)
        return snapshot_df if changes_df is None else snapshot_df.union(changes_df)

    def keys(self, table: Table | str) -> DataFrame:
        """Return the distinct natural keys of a table."""
        table = declared(table)
        keys_df = self.history(table).select(*table.key)
        return (
            keys_df.distinct()
            if table.key_may_repeat or len(self.writes(table)) > 1
            else keys_df
        )

    def replace(self, table: Table | str, df: DataFrame) -> int:
        """Replace the table's contents with a snapshot of `df` and return the new version number."""
        return self._write(declared(table), df, SNAPSHOT, {})

    def put(self, table: Table | str, df: DataFrame, **metadata: int) -> int:
        """Upsert rows by row key and return the new version number.

        Row keys must be unique and non-null. The table is created if missing. In a removable table,
        a row with `REMOVED` set is a tombstone that deletes the stored row. Metadata is committed atomically
        with the rows; a `highest_pk` entry reserves surrogate keys up to that value.
        """
        table = declared(table)
        change_set_count = len(self.writes(table)) - 1
        if change_set_count < 0:
            return self._write(table, df, SNAPSHOT, metadata)
        if change_set_count and change_set_count % self.compaction_interval == 0:
            snapshot_size, *change_sizes = self._sizes(table)
            if 2 * sum(change_sizes) >= snapshot_size:
                self.compact(table)
        return self._write(table, df, CHANGES, metadata)

    def compact(self, table: Table | str) -> None:
        """Merge the change sets into a new, self-contained snapshot that any Parquet reader can use.

        Output is range-partitioned by time, so a narrow date filter skips most of a year's files. For tables with
        a single BIGINT row key, this is usually the only shuffle of full rows.
        """
        table = declared(table)
        snapshot_df, changes_df = self._snapshot_and_changes(table, ())
        if changes_df is not None and [
            table.columns[name] for name in table.row_key
        ] == [BIGINT]:
            merged_df = apply_changes(
                snapshot_df, changes_df, *table.row_key, desc(WRITE_NO)
            )
            df = _exclude_tombstones(table, merged_df).select(
                *table.stored_schema.names
            )
        else:
            df = self.read(table, with_origins=True)
        self._write(
            table,
            df.repartitionByRange(*_get_sort_columns(table)),
            SNAPSHOT,
            self.notes(table),
        )

    def obsolete_folders(self, table: Table | str) -> list[str]:
        """List directories older than the latest snapshot, for a retention job to delete once no reader uses them."""
        table = declared(table)
        current = self.writes(table)
        return [
            folder.path
            for folder in self._home(table).started()
            if current and folder.number < current[0].number
        ]

    def _only_live(self, table: Table, history_df: DataFrame) -> DataFrame:
        if len(self.writes(table)) > 1:
            return get_latest_live_rows(history_df, table)
        return (
            deduplicate_by_natural_key(history_df, table)
            if table.key_may_repeat
            else history_df
        )

    def _add_missing(
        self, tables: Iterable[Table], get_initial_df: Callable[[Table], DataFrame]
    ) -> Store:
        def create_table(table: Table) -> None:
            self.replace(table, get_initial_df(table))

        run_concurrently(
            self.spark,
            [
                partial(create_table, table)
                for table in tables
                if not self.exists(table)
            ],
        )
        return self

    def _home(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.location}/{table.name}")

    def _sizes(self, table: Table) -> list[int]:
        return list(map(self._home(table).size_in_bytes, self.writes(table)))

    def _snapshot_and_changes(
        self, table: Table, within: Scope
    ) -> tuple[DataFrame, DataFrame | None]:
        folders = self.writes(table)
        if not folders:
            raise FileNotFoundError(f"no table {table.name} in {self.location}")
        snapshot, *change_sets = folders
        snapshot_df = self.spark.read.schema(table.stored_schema).parquet(snapshot.path)
        snapshot_df = _apply_scope(
            table, snapshot_df.withColumn(WRITE_NO, lit(snapshot.number)), within
        )
        if not change_sets:
            return snapshot_df, None
        # Partition discovery exposes each directory's version as a column, so one scan reads all change sets.
        reader = self.spark.read.schema(table.stored_schema.add(CHANGES, INT))
        reader = reader.option("basePath", f"{self.location}/{table.name}")
        changes_df = reader.parquet(
            *[folder.path for folder in change_sets]
        ).withColumnRenamed(CHANGES, WRITE_NO)
        return snapshot_df, _apply_scope(table, changes_df, within)

    def _write(
        self, table: Table, df: DataFrame, label: str, metadata: Mapping[str, int]
    ) -> int:
        _validate_schema(table, df)
        table_dir = self._home(table)
        pk_observation = Observation()
        df = df.select(
            *[name for name in table.stored_schema.names if name in df.columns]
        )
        if has_pk := "pk" in table.columns:
            previous_max_pk = max(
                self.highest_pk(table) if label == CHANGES else 0,
                metadata.get(_HIGHEST_PK, 0),
            )
            df = df.observe(
                pk_observation, merge.max_surrogate_key().alias(_HIGHEST_PK)
            )
        partition_col = YEAR if table.period_column else table.split_by
        if partition_col:
            df = with_year(table, df).sortWithinPartitions(
                partition_col, *_get_sort_columns(table)
            )
        folder = table_dir.next_numbered(label)
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
            folder.path, partitionBy=partition_col, compression="zstd"
        )
        if has_pk:
            metadata = {
                **metadata,
                _HIGHEST_PK: max(previous_max_pk, pk_observation.get[_HIGHEST_PK]),
            }
        table_dir.mark_finished(folder, metadata)
        return folder.number


def get_latest_live_rows(history_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate `Store.history` output to the latest version of each natural key's live row."""
    return first_per_key(history_df, table.key, *table.row_key, desc(WRITE_NO))


def with_year(table: Table, df: DataFrame) -> DataFrame:
    """Add `YEAR` for tables with a period column, unless partition discovery has already supplied it."""
    if not table.period_column or YEAR in df.columns:
        return df
    return df.withColumn(
        YEAR, year("gen_date") if table.period_column == "gen_date" else col("gen_year")
    )


def _apply_scope(table: Table, df: DataFrame, within: Scope) -> DataFrame:
    df = with_year(table, df)
    for criterion in within:
        df = (
            df.filter(criterion)
            if isinstance(criterion, Column)
            else df.join(criterion, criterion.columns, "left_semi")
        )
    return df.select(
        *table.stored_schema.names, WRITE_NO, *([YEAR] if table.period_column else [])
    )


def _exclude_tombstones(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(col(REMOVED).isNull()) if table.removable else df


def _get_sort_columns(table: Table) -> list[str]:
    return list(
        dict.fromkeys(
            filter(
                None, [table.split_by, table.period_column, *table.key, *table.row_key]
            )
        )
    )


def _validate_schema(table: Table, df: DataFrame) -> None:
    actual = {field.simpleString() for field in df.schema}
    missing = {field.simpleString() for field in table.schema} - actual
    unexpected = actual - {field.simpleString() for field in table.stored_schema}
    if missing or unexpected:
        raise ValueError(
            f"rows don't fit {table.name}: missing {sorted(missing)}, unexpected {sorted(unexpected)}"
        )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return (
        spark.range(0).select(lit(None).cast(table.schema).alias("row")).select("row.*")
    )


def read_table(spark: SparkSession, location: str, table: Table | str) -> DataFrame:
    """Read a declared table from a store or a plain directory of Parquet tables."""
    return Store(spark, location).read(table)
