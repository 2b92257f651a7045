"""Helpers for streaming declared tables from Parquet files and starting queries that write to a store."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.runtime import is_local, new_scratch_path, session_setting
from sunledger.schemas import Table
from sunledger.sources.folders import Folder
from sunledger.sources.store import Store

# State can exceed the heap, so store it in RocksDB. A join's state stores share one database, and changelog
# checkpointing persists only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay(
    df: DataFrame, table: Table, num_batches: int, staging_path: str | None = None
) -> DataFrame:
    """Replay a static DataFrame in roughly `num_batches` micro-batches to backfill through a streaming job.

    The rows are staged under `staging_path` once. Later calls stream the same files, so an
    interrupted job can resume.
    """
    spark = df.sparkSession
    staging_dir = Folder(spark, staging_path or new_scratch_path(spark, "replay"))
    feed_dir = staging_dir.latest_finished()
    if feed_dir is None:
        feed_dir = staging_dir.next_numbered("feed")
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.select(*table.columns).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(feed_dir.path)
        staging_dir.mark_finished(feed_dir)
    file_count = len(
        spark.read.schema(table.schema).parquet(feed_dir.path).inputFiles()
    )
    return read_stream(spark, feed_dir.path, table, math.ceil(file_count / num_batches))


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `process_batch`, which must be idempotent.

    The checkpoint is kept in the store, so a restarted query resumes where it left off. `interval` sets a
    processing-time trigger, such as "5 minutes"; without it, the query processes all available data and stops.
    """
    spark = stream.sparkSession
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Cap shuffle partitions: each state partition is a separate RocksDB instance, and Spark never coalesces them.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
                spark.sparkContext.defaultParallelism,
            )
        )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{store.location}/streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with ExitStack() as overrides:
        for setting in settings.items():
            overrides.enter_context(session_setting(spark, *setting))
        return writer.start()
