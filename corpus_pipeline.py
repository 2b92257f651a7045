"""Convert raw documents to training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except
the last preserves all input columns, including extra columns with any name. Long texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from sunledger.llm.language_id import filter_by_language_score, train_language_model
from sunledger.llm.minhash import SimilarityConfig
from sunledger.llm.mixing import mix_sources
from sunledger.llm.near_duplicates import drop_near_duplicates
from sunledger.llm.packing import pack
from sunledger.llm.pii import redact
from sunledger.llm.queries import (
    END_OF_DOCUMENT_ID,
    TRAINING_MIX,
    default_tokenizer_file,
    read_corpus_table,
)
from sunledger.llm.scratch import store
from sunledger.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and filter with a confidence threshold of 0.5.

    Documents whose text is null, empty or has no letters are always dropped; if no document is labelled, only
    those are dropped. Duplicate rows are treated identically. Ties between languages are broken by code point order.
    """
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster.

    Documents with null or empty text are kept without being clustered. Rows with the same id are deduplicated,
    and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact addresses, card numbers, phone numbers and other identifiers discovered from their contexts.

    No rows are dropped, and null or empty text is left unchanged. Overlapping matches are merged.
    """
    return redact(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep their original id.

    Null or empty text has zero weight, null counts as a separate source, and duplicate rows are sampled identically.
    """
    return mix_sources(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of token ids, each with a checksum.

    Each row is treated as a separate document. Null or empty text produces only the end-of-document token.
    """
    sequences = pack(
        docs, default_tokenizer_file(), END_OF_DOCUMENT_ID, max_length=2048
    )
    return sequences.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="a new folder for the sequences, with a subfolder for each length",
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
