"""Training sequences without padding, and without attention across documents.

Following Pouransari et al., "Dataset Decomposition" (2024), a document is cut into pieces whose lengths
are the binary digits of its own. Each piece is one sequence, and sequences of equal length make up a
bucket, from which batches with a fixed number of tokens are drawn. Token ids are shuffled only if the
sequences are to be dealt in a seeded order.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from sunledger.llm.batches import (
    to_binary_array,
    rebatch_by_text_size,
    lengths_to_offsets,
)
from sunledger.llm.columns import text_or_empty
from sunledger.llm.scratch import store
from sunledger.llm.tokens import BatchEncoder
from sunledger.runtime import broadcast_if_small

_BATCH_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, block int, place long"


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    seed: int | None = None,
) -> DataFrame:
    """Cut the documents into sequences and number these: `decompose`, with a seed `deal`, then `into_buckets`.

    Without a seed, each bucket has its sequences in the order in which they were read.
    """
    pieces = decompose_documents(docs, tokenizer_file, end_id, max_length)
    return assign_sequence_ids(pieces if seed is None else shuffle_pieces(pieces, seed))


def decompose_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each text, append `end_id`, and cut it into powers of two up to `max_length`, longest first.

    Returns a row per piece: `doc_id`, `start` (the document's ids before it), `length`, `doc_tokens`,
    `ids` (unsigned 32-bit, little-endian), and the `block` and `place` that `into_buckets` needs.

    A null or empty text is the end id alone, and a long one gives as many full pieces as it needs. Every
    row is a document of its own, even if it repeats another or has a null id.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        filled = np.zeros(len(bucket_lengths), np.int64)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            encoder = encoder or BatchEncoder(definition.value)
            ids, text_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, text_offsets[1:], end_id).astype("<u4", copy=False)
            doc_tokens = np.diff(text_offsets).astype(np.int64) + 1
            doc, bucket = _power_of_two_pieces(doc_tokens, bucket_lengths)
            offsets = lengths_to_offsets(bucket_lengths[bucket])
            counts = filled + np.cumsum(
                bucket[:, None] == np.arange(len(bucket_lengths)), axis=0
            )
            filled = counts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc],
                    "length": bucket_lengths[bucket],
                    "doc_tokens": doc_tokens[doc],
                    "ids": to_binary_array(ids, offsets * ids.itemsize),
                    "block": np.full(
                        len(doc), TaskContext.get().partitionId(), np.int32
                    ),
                    "place": counts[np.arange(len(doc)), bucket] - 1,
                }
            )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(cut, _PIECES_SCHEMA)


def shuffle_pieces(
    pieces: DataFrame, seed: int = 0, n_blocks: int = 1 << 14
) -> DataFrame:
    """Put the pieces of each bucket in a random order that follows from them and the parameters alone.

    Sequence ids and batches are then the same on any cluster and for any layout of the documents, and a long
    document is spread over many batches. Each block of a bucket is sorted by one task, so a larger corpus wants
    more blocks. Pieces that are equal in every column, the id too, follow each other.
    """
    content = pieces.drop("block", "place").columns
    drawn = pieces.withColumn("place", xxhash64(lit(seed), *content))
    dealt = drawn.withColumn("block", pmod("place", lit(n_blocks)).cast("int"))
    position = row_number().over(
        Window.partitionBy("length", "block").orderBy("place", *content)
    )
    return dealt.withColumn("place", position.cast("long") - 1)


def assign_sequence_ids(pieces: DataFrame, batch_tokens: int = 1 << 16) -> DataFrame:
    """Add `sequence_id`, `offset` and `batch_no` to the pieces of `decompose`, keeping their other columns.

    Sequence ids run from 0 without gaps, bucket by bucket from the longest. A sequence is one piece, so
    its offset is 0. Batches are numbered within their bucket, and all but its last hold `batch_tokens`.
    Only each block's count per bucket is shuffled to get there.
    """
    pieces = store(pieces, "pieces")
    blocks = pieces.groupBy("length", "block").count()
    buckets = blocks.groupBy("length").agg(F.sum("count").alias("count"))

    def before(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - col("count")

    buckets = buckets.select(
        "length", before(Window.orderBy(desc("length"))).alias("bucket_start")
    )
    blocks = blocks.withColumn(
        "block_start", before(Window.partitionBy("length").orderBy("block"))
    ).drop("count")
    starts = store(blocks.join(broadcast(buckets), "length"), "block-starts")
    in_bucket = col("block_start") + col("place")
    return pieces.join(broadcast_if_small(starts), ["length", "block"]).select(
        *pieces.drop("block", "place").columns,
        (col("bucket_start") + in_bucket).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        floor(in_bucket * col("length") / batch_tokens).alias("batch_no"),
    )


def _power_of_two_pieces(
    doc_tokens: np.ndarray, bucket_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The document and the bucket of every piece, in the order of the tokens."""
    counts = doc_tokens[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    return np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
    )
