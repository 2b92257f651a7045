"""A copy of the store bucketed by `sid`, so a system's rows are in the same bucket of every table.

Joins, aggregations and windows by `sid` need no shuffle: each bucket's task reads one sorted file per table.
The copy contains only live rows, so a system adds at most one row per calendar period, which limits skew.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunledger.runtime import run_concurrently
from sunledger.schemas import SERIES, SYSTEMS, Table, declared, validate_names
from sunledger.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, NumberedFolder
from sunledger.sources.store import WRITE_NO, Store, get_latest_live_rows

BUCKETED_TABLES = (SYSTEMS, *SERIES.values())

BUILT, MERGED, KEPT = "built", "merged", "kept"


class BucketedCopy:
    """Tables bucketed by `sid` and sorted by their natural key, under one root directory.

    Each table refresh writes a new versioned directory whose metadata records the bucket count and the store
    write it reflects. Any later session can therefore open the copy without a persistent metastore.

    If `buckets` is omitted, an existing copy keeps its bucket count and a new copy defaults to the session's
    number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.location = Folder(spark, location).qualified()
        bucket_counts = (self._notes(table).get("buckets") for table in BUCKETED_TABLES)
        self.buckets = buckets or next(
            filter(None, bucket_counts),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def refresh(
        self, store: Store, tables: Iterable[Table | str] = BUCKETED_TABLES
    ) -> dict[str, str]:
        """Refresh tables from a store and return the action taken for each: `built`, `merged` or `kept`.

        If the store has only added change sets, only those are shuffled, then merged in bucket by bucket.
        """
        tables = {table.name: table for table in map(declared, tables)}
        validate_names(
            "table of systems", tables, [table.name for table in BUCKETED_TABLES]
        )
        refresh_tasks = [
            partial(self._refresh, store, table) for table in tables.values()
        ]
        return dict(zip(tables, run_concurrently(self.spark, refresh_tasks)))

    def live(self, table: Table | str) -> DataFrame:
        """Return a bucketed scan of a table's live rows as of its last refresh."""
        table = declared(table)
        version_dir = self._home(table).latest_finished()
        if version_dir is None:
            raise FileNotFoundError(f"no table {table.name} in {self.location}")
        location = version_dir.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet CLUSTERED BY (sid) "
                f"SORTED BY ({', '.join(table.key)}) INTO {self._notes(table)['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def merged_with(self, table: Table, changes_df: DataFrame) -> DataFrame:
        """Return the live rows after merging later writes from `Store.history`. Only the changes are shuffled."""
        changes_df = get_latest_live_rows(
            changes_df.select(*table.columns, WRITE_NO), table
        ).repartition(self.buckets, "sid")
        return get_latest_live_rows(
            changes_df.union(self.live(table).withColumn(WRITE_NO, lit(-1))), table
        )

    def _refresh(self, store: Store, table: Table) -> str:
        live_df = store.live(table)
        writes = store.writes(table)
        metadata = self._notes(table)
        expected_metadata = {
            "buckets": self.buckets,
            "snapshot": self._fingerprint(writes[0]),
        }
        if (
            not expected_metadata.items() <= metadata.items()
            or metadata["write"] > writes[-1].number
        ):
            action = BUILT
            df = live_df.repartition(self.buckets, "sid")
        elif metadata["write"] < writes[-1].number:
            action = MERGED
            df = self.merged_with(
                table, store.history(table, [col(WRITE_NO) > metadata["write"]])
            )
        else:
            return KEPT
        table_dir = self._home(table)
        version_dir = table_dir.next_numbered("buckets")
        writer = (
            df.select(*table.columns)
            .write.bucketBy(self.buckets, "sid")
            .sortBy(*table.key)
        )
        with self._catalog_name() as name:
            writer.saveAsTable(
                name,
                format="parquet",
                path=version_dir.path,
                **NO_SUCCESS_MARKER_OPTIONS,
            )
        table_dir.mark_finished(
            version_dir, {**expected_metadata, "write": writes[-1].number}
        )
        return action

    def _fingerprint(self, snapshot: NumberedFolder) -> int:
        """Hash a snapshot's path, size and mtime to detect a newer snapshot, another store or a replaced plain table."""
        snapshot_dir = Folder(self.spark, snapshot.path)
        return zlib.crc32(
            f"{snapshot_dir.qualified()} {snapshot_dir.size_in_bytes()} {snapshot_dir.modified_at()}".encode()
        )

    def _home(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self.location}/{table.name}")

    def _notes(self, table: Table) -> dict[str, int]:
        table_dir = self._home(table)
        version_dir = table_dir.latest_finished()
        return table_dir.notes(version_dir) if version_dir else {}

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires a catalog table. Dropping it on exit keeps the files."""
        name = f"sunledger_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
