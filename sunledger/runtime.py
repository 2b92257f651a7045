"""Spark session utilities: shared scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20
DISTINCT_ROWS_PER_TASK = 500_000

# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. With concurrent callers, the last to exit restores the original."""
    with _overrides_lock:
        values = _overrides.setdefault((spark, name), [spark.conf.get(name, None)])
        values.append(value)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(value, 1)]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _overrides[spark, name]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sunledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/sunledger/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, split_by: str | None = None) -> DataFrame:
    """Write rows to shared scratch storage as Parquet, optionally partitioned by `split_by`, and read them back.

    Use this for large results when several jobs each read a subset. The data survives executor loss, and
    readers get column pruning, predicate pushdown and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Use this for iterative job state, which is read in full."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether materialized or checkpointed keys are within the broadcast row and byte limits."""
    size_exprs = [
        F.sum(octet_length(name))
        for name, dtype in keys.dtypes
        if dtype in ("string", "binary")
    ]
    n_rows, *n_bytes = keys.agg(count("*"), *size_exprs).first()
    return (
        n_rows <= MAX_BROADCAST_KEYS
        and sum(filter(None, n_bytes)) <= MAX_BROADCAST_TEXT_BYTES
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough. Larger ones use a shuffle join."""
    return keys.hint("broadcast") if is_broadcastable(keys) else keys


def repartition_if_small(scan_df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive parsing. Large scans are not shuffled."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, *key)
        if scan_df.rdd.getNumPartitions() * 2 <= parallelism
        else scan_df
    )


def partitioned_distinct(rows: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate up to `max_rows` narrow rows, using enough partitions to keep each task's hash table small.

    Adaptive query execution sizes partitions by compressed bytes, which greatly understates these rows' memory use.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(max_rows / DISTINCT_ROWS_PER_TASK)), *rows.columns
    ).distinct()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module doesn't need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
