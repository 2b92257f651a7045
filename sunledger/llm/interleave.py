"""Merge the Burrows-Wheeler transforms (BWTs) of many shards by iteratively refining their interleave.

The interleave maps each row of the merged BWT to its source shard (Holt and McMillan, 2014).
It starts as the concatenation of the shards. Each pass is a stable bucket sort by symbol, so after
h passes the rows are sorted by their first h symbols without any suffix comparisons.
Rows that have not yet been separated form a block and share a prefix of h symbols (Egidi and Manzini, 2017).

Here the interleave is run-length encoded: each run holds one shard's consecutive rows within one block.
Sorting the runs by `prefix`, `shard` and `first_row` reconstructs it. A block has at most one run per
shard, regardless of how often its passage occurs. The BWTs stay in their files; only runs are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sunledger.llm import bwt
from sunledger.llm.batches import to_binary_array, rebatch_by_text_size
from sunledger.llm.scratch import TaskFiles, store, resolve_task_files
from sunledger.operators.rows import join_skewed_to_aggregate, union_all
from sunledger.runtime import new_scratch_path

# `common` is the prefix length in bytes, and `last` is the byte length of the prefix's last phrase.
RUNS_SCHEMA = (
    "prefix binary, shard long, first_row int, width int, common int, last int"
)

# Very short phrases occur only in periodic text. Blocks whose prefix is still too short after this many passes
# are emitted as is, which slows down a later comparison but loses no matches.
MAX_PASSES = 5


@dataclass(frozen=True)
class Shard:
    """Reads and writes the files of one shard."""

    files: TaskFiles
    number: int

    def write(self, docs: pa.RecordBatch, transform: pa.Table) -> None:
        self.files.write_table(f"{self.number}-docs.arrow", pa.table(docs))
        self.files.write_table(f"{self.number}-transform.arrow", transform)

    def docs(self) -> pa.RecordBatch:
        return self.files.read_table(f"{self.number}-docs.arrow").to_batches()[0]

    def transform(self) -> pa.Table:
        return self.files.read_table(f"{self.number}-transform.arrow")


class ShardedIndex:
    """Texts sharded within their input partitions and stored in shared scratch space, with one BWT per shard.

    Attributes:
        runs: The initial interleave: a single block with one run per shard.
        n_shards: Number of shards.
    """

    def __init__(
        self, texts: DataFrame, parser: bwt.PhraseParser, shard_bytes: int
    ) -> None:
        spark = texts.sparkSession
        files = resolve_task_files(spark, new_scratch_path(spark, "shards"))

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch_no, docs in enumerate(rebatch_by_text_size(batches, shard_bytes)):
                shard = Shard(
                    files, (TaskContext.get().taskAttemptId() << 24) + batch_no
                )
                transform = bwt.transform(docs["text"], parser)
                shard.write(docs, transform)
                yield _build_runs_batch(
                    pa.array([b""]),
                    shard,
                    first_row=[0],
                    width=[len(transform)],
                    common=[0],
                    last=[0],
                )

        self.phrasing, self._files = parser, files
        self.runs = store(texts.mapInArrow(build_shards, RUNS_SCHEMA), "shard-list")
        self.n_shards = self.runs.count()

    def per_shard(
        self,
        df: DataFrame,
        func: Callable[[Shard, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard and its rows. Repartitions explicitly, since even a few rows can be expensive."""
        files = self._files

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches).combine_chunks()
            yield from func(Shard(files, table["shard"][0].as_py()), table)

        return (
            df.repartition(max(self.n_shards, 1), "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )

    def refine(self, runs: DataFrame, enough_bytes: int) -> DataFrame:
        """Run one refinement pass, extending each block's prefix by one symbol, and return the new runs.

        Prefixes that reach `enough_bytes` even without their last phrase are dropped, because the
        previous pass already produced the result for their rows.
        """

        def extend_prefixes(shard: Shard, table: pa.Table) -> Iterator[pa.RecordBatch]:
            transform = shard.transform()
            run_idx, row_idx, width = bwt.backward_step(
                transform, table["first_row"].to_numpy(), table["width"].to_numpy()
            )
            parent_runs = table.take(run_idx)
            bwt_rows = transform.take(row_idx)
            prefix_len = (
                parent_runs["common"].to_numpy() + bwt_rows["length"].to_numpy()
            )
            last_len = np.where(
                parent_runs["last"].to_numpy() > 0,
                parent_runs["last"].to_numpy(),
                prefix_len,
            )
            symbols = to_binary_array(
                bwt_rows["symbol"].to_numpy().astype(">u8"),
                8 * np.arange(len(row_idx) + 1),
            )
            prefix = pc.binary_join_element_wise(
                symbols, parent_runs["prefix"].combine_chunks(), b""
            )
            extended = _build_runs_batch(
                prefix,
                shard,
                first_row=bwt_rows["longer"].to_numpy(),
                width=width,
                common=prefix_len,
                last=last_len,
            )
            yield extended.filter(prefix_len - last_len < enough_bytes)

        return self.per_shard(runs.drop("block_width"), extend_prefixes, RUNS_SCHEMA)

    def repeated_intervals(self) -> DataFrame:
        """Return the runs of blocks in which two or more suffixes share at least `phrasing.sure_bytes` bytes.

        A single-row block has reached its final position in the merged order and is dropped from later passes,
        so the cost of every pass after the first is proportional to the repeated text. Intervals are disjoint.
        """
        runs = self.runs
        intervals = []
        min_prefix_bytes = self.phrasing.sure_bytes
        for remaining_passes in reversed(range(MAX_PASSES)):
            runs = store(
                filter_multi_row_blocks(self.refine(runs, min_prefix_bytes)),
                "interleave",
            )
            intervals.append(
                runs.filter(col("common") >= min_prefix_bytes)
                if remaining_passes
                else runs
            )
            if runs.isEmpty():
                break
        return union_all(intervals)


def filter_multi_row_blocks(runs: DataFrame) -> DataFrame:
    """Keep the runs of blocks with more than one row, adding the block's row count as `block_width`.

    A common passage has a run in every shard, which skews the join key. Its widths are partially aggregated in each
    task, and AQE splits its partition in the join. The runs are computed twice, which is cheaper than materializing.
    """
    block_widths = runs.groupBy(col("prefix").alias("prefix")).agg(
        F.sum("width").alias("block_width")
    )
    # Force a sort-merge join: Spark estimates a pass's output to be as small as its input and would broadcast it.
    return join_skewed_to_aggregate(
        runs.hint("merge"), block_widths.filter(col("block_width") > 1), "prefix"
    )


def _build_runs_batch(
    prefix: pa.Array, shard: Shard, **int_columns: np.ndarray | list[int]
) -> pa.RecordBatch:
    columns = {
        name: np.asarray(values, np.int32) for name, values in int_columns.items()
    }
    return pa.record_batch(
        {"prefix": prefix, "shard": np.full(len(prefix), shard.number), **columns}
    )
