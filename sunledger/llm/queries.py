"""Reports that apply each corpus operator, with its production settings, to a whole table.

Each takes a SparkSession and a directory containing `documents.parquet`, `embeddings.parquet` or `pages.parquet`.
They summarize the operators' output (texts, spans and files) as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from sunledger.llm import packing, pii, warc
from sunledger.llm.capture_index import merge_runs
from sunledger.llm.columns import in_fold
from sunledger.llm.language_id import predict_language, train_language_model
from sunledger.llm.licenses import distinct_notice_labels, scan_licenses
from sunledger.llm.lm_scoring import score_documents, train_corpus_model
from sunledger.llm.minhash import SimilarityConfig
from sunledger.llm.mixing import MixConfig, plan_repeats
from sunledger.llm.near_duplicates import group_near_duplicates
from sunledger.llm.quality import evaluate_quality
from sunledger.llm.repeats import remove_repeated_substrings
from sunledger.llm.vector_search import VectorIndex
from sunledger.runtime import new_scratch_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
END_OF_DOCUMENT_ID = 1

# License phrases whose exact matches are counted in the license report.
BASELINE_LICENSE_PHRASES = (
    "under the mit license",
    "apache license version 2",
    "cc by nc",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts by kind, a digest of those matches, and all its spans.

    Explicit credentials, other occurrences of seed values and learned pattern matches are counted separately.
    """

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            rank = array_position(
                array(*map(lit, pii.PII_RULES), span["kind"]), span["kind"]
            )
            label = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                rank.alias("rank"), span["start"].alias("start"), label.alias("label")
            )

        return array_join(sort_array(transform(spans, to_sortable_entry))["label"], ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    def filter_by_detector(detector: str) -> Column:
        return F.filter("spans", lambda span: span["found_by"] == detector)

    rule_spans = filter_by_detector("rule")
    other_detectors = {
        "n_credentials": "credential",
        "n_repeated": "seed",
        "n_induced": "pattern",
    }
    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_spans(rule_spans, kind).alias(f"n_{kind}") for kind in pii.PII_RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        *(
            size(filter_by_detector(detector)).cast("long").alias(name)
            for name, detector in other_detectors.items()
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and a digest of the remaining bytes.

    `n_shared` counts the bytes in passages of over 50 words that also occur in another document, removed or not.
    """
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"),
        min_length=400,
        passage_words=51,
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        aggregate(
            "shared",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_shared"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, its source's target in the training mix and the word count it contributes."""
    return plan_repeats(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, min_percent=85)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the document position and token id checksum of each training sequence of at most 2048 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.decompose_documents(
        docs,
        tokenizer_file or default_tokenizer_file(),
        END_OF_DOCUMENT_ID,
        max_length=2048,
    )
    sequences = packing.assign_sequence_ids(
        packing.shuffle_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    )
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "batch_no",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on the corpus with one seventh held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_corpus_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    ).drop("clean_text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 neighbors by inner product of each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a neural network trained with a quarter of the corpus held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = predict_language(
        col("text"), train_language_model(docs.filter(~held_out))
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in `output`, read them back, and return their index, ordered by range and position."""
    archive_dir = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return merge_runs(warc.read_capture_runs(spark, archive_dir)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "capture_no", "range_no", "position"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact matches of three common license phrases, and the labels and spans of all its notices.

    `score` is the highest similarity among the document's notices, or 0 if it has none.
    """
    baseline_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0)
        & notice["wording"].isin(*BASELINE_LICENSE_PHRASES),
    )
    spans = transform(
        "notices",
        lambda notice: concat_ws(
            ":", *(notice[name] for name in ("label", "start", "end"))
        ),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(baseline_matches).cast("long").alias("n_base"),
        array_min(baseline_matches["first_word"]).alias("first_word"),
        array_max(baseline_matches["first_word"]).alias("last_word"),
        array_join(distinct_notice_labels(baseline_matches), ",").alias("base_labels"),
        array_join(distinct_notice_labels("notices"), ",").alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
        size(F.filter("notices", lambda notice: notice["edits"] > 0))
        .cast("long")
        .alias("n_inexact"),
        array_join(spans, ",").alias("spans"),
    )
