import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sunledger.llm import bwt, queries
from sunledger.llm.interleave import ShardedIndex, filter_multi_row_blocks
from sunledger.llm.repeats import remove_repeated_substrings
from sunledger.runtime import session_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    write_corpus,
)
from tests.tables import physical_plan, read_rows


def brute_force(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + length])
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    for text in encoded:
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[hash(text[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"\1+", mask)], kept_bytes


def brute_force_shared(texts, n_words):
    """For each text, yield the byte spans covered by word n-grams that also occur in another text."""

    def iter_ngrams(text):
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        for first, last in zip(words, words[n_words - 1 :]):
            yield hash(
                tuple(text[first.start() : last.end()].split())
            ), first.start(), last.end()

    encoded = [(text or "").encode() for text in texts]
    doc_freq = Counter(
        ngram_hash
        for text in encoded
        for ngram_hash in {ngram_hash for ngram_hash, *_ in iter_ngrams(text)}
    )
    for text in encoded:
        mask = bytearray(len(text))
        for ngram_hash, start, end in iter_ngrams(text):
            if doc_freq[ngram_hash] > 1:
                mask[start:end] = b"\1" * (end - start)
        yield [match.span() for match in re.finditer(b"\1+", mask)]


def generate_edge_case_texts(length):
    rng = random.Random(length)
    shared = generate_text(length, "shared")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * length,
        "b" * (length + 1),
        "é" * 4 * length,
        "abc" * length + "x" + "abc" * length,
    ]
    texts += [
        template.format(generate_text(length, size)[:size])
        for size in (length - 1, length)
        for template in ("<{}!", "{}?")
    ]
    texts += [
        shared,
        shared[: length // 2],
        shared[length // 2 : length + 5],
        " | ".join([generate_text(length, 1)] * 2),
    ]
    for i in range(40):
        start = rng.randrange(len(shared) // 2)
        passage = shared[start : start + rng.randrange(3 * length)]
        texts.append(f"{generate_text(rng.randrange(30), i)}{passage}{i}")
    return [
        *texts,
        "".join(rng.choices("ab", k=5000)),
        generate_text(12_000, "long") + shared,
    ]


@pytest.mark.parametrize(
    ("length", "max_task_interval"), [(400, 10_000), (400, 6), (21, 10_000)]
)
def test_substring_removal_matches_brute_force(spark, length, max_task_interval):
    texts = generate_edge_case_texts(length)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        results = collect_by_id(
            remove_repeated_substrings(
                table(spark, documents(texts)), length, 20_000, max_task_interval
            )
        )
    for doc_id, (removed_spans, kept_bytes) in enumerate(brute_force(texts, length)):
        assert [
            tuple(span) for span in results[doc_id].removed
        ] == removed_spans, texts[doc_id]
        assert results[doc_id].kept == kept_bytes


def test_duplicate_rows_and_null_ids_are_treated_as_separate_documents(spark):
    rows = [{"doc_id": 1, "text": generate_text(200, 1)}] * 2 + [
        {"doc_id": None, "text": generate_text(200, 2)}
    ]
    results = remove_repeated_substrings(table(spark, rows)).collect()
    assert Counter((row.doc_id, row.kept) for row in results) == {
        (1, b""): 2,
        (None, generate_text(200, 2).encode()): 1,
    }


@pytest.mark.parametrize(("n_words", "shard_bytes"), [(51, 3000), (2, 1 << 20)])
def test_shared_passages_match_brute_force(spark, n_words, shard_bytes):
    base_text = generate_text(60, "spaced", "de")
    texts = [
        *generate_edge_case_texts(400),
        base_text,
        base_text.replace(" ", "\r\n\t"),
        base_text.upper(),
    ]
    texts += ["x " * 90, " x" * 51, "y " * 90]
    results = collect_by_id(
        remove_repeated_substrings(
            table(spark, documents(texts)),
            shard_bytes=shard_bytes,
            passage_words=n_words,
        )
    )
    for doc_id, (shared_spans, (removed_spans, kept_bytes)) in enumerate(
        zip(brute_force_shared(texts, n_words), brute_force(texts, 400))
    ):
        assert [tuple(span) for span in results[doc_id].shared] == shared_spans, texts[
            doc_id
        ]
        assert (
            [tuple(span) for span in results[doc_id].removed],
            results[doc_id].kept,
        ) == (removed_spans, kept_bytes)


def test_detects_shared_passages_across_rows_regardless_of_doc_id(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "z a b c"),
        (None, "d e f d e f"),
        (2, None),
        (3, " "),
        (4, "a b"),
    ]
    docs_df = table(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    results = remove_repeated_substrings(
        docs_df, shard_bytes=1, passage_words=3
    ).collect()
    expected = [(1, (0, 5)), (1, (0, 5)), (None, (2, 7)), (None,), (2,), (3,), (4,)]
    assert Counter((row.doc_id, *map(tuple, row.shared)) for row in results) == Counter(
        expected
    )


def test_report_counts_shared_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit, at_limit, intra_doc = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in zip("abc", (51, 50, 51))
    )
    texts = [
        f"one {over_limit}",
        f"{over_limit} two",
        f"one {at_limit}",
        f"{at_limit} two",
        f"{intra_doc} and {intra_doc}",
    ]
    results = collect_by_id(
        queries.repeated_passages(spark, write_corpus(tmp_path, documents(texts)))
    )
    assert [results[doc_id].n_removed for doc_id in range(5)] == [0] * 5
    assert [results[doc_id].n_shared for doc_id in range(5)] == [
        len(over_limit),
        len(over_limit),
        0,
        0,
        0,
    ]


def test_refined_interleave_matches_unsharded_bwt(spark):
    parser = bwt.PhraseParser(40)
    shared = generate_text(4, "shared")
    texts = [
        f"{generate_text(10, i)} {shared} {generate_text(10, -i - 1)}"
        for i in range(12)
    ]
    docs_df = table(spark, documents(texts)).select(
        "doc_id", col("text").cast("binary")
    )
    index = ShardedIndex(docs_df, parser, shard_bytes=800)

    full_bwt = bwt.transform(pa.array(texts), parser)
    symbols = full_bwt["symbol"].to_numpy()
    next_suffix = np.argsort(full_bwt["longer"].to_numpy())
    prefixes = np.stack(
        [
            symbols[next_suffix],
            symbols[next_suffix[next_suffix]],
            symbols[next_suffix[next_suffix[next_suffix]]],
        ],
        axis=1,
    )
    expected = [
        (row.astype(">u8").tobytes(), int(symbol))
        for row, symbol in zip(prefixes, symbols)
        if row.all()
    ]

    def expand_runs(shard, runs):
        shard_symbols = shard.transform()["symbol"].to_pylist()
        for run in runs.to_pylist():
            run_symbols = shard_symbols[
                run["first_row"] : run["first_row"] + run["width"]
            ]
            yield pa.record_batch(
                {
                    "prefix": [run["prefix"]] * len(run_symbols),
                    "symbol": list(map(str, run_symbols)),
                }
            )

    runs_df = index.runs
    assert runs_df.count() > 3
    for _ in range(3):
        runs_df = index.refine(runs_df, enough_bytes=1000)
    merged = index.per_shard(
        runs_df, expand_runs, "prefix binary, symbol string"
    ).collect()
    assert sorted((row.prefix, int(row.symbol)) for row in merged) == sorted(expected)
    assert sorted(row.prefix for row in merged) == [prefix for prefix, _ in expected]


def test_block_filter_uses_skew_join_for_hot_prefix(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    runs_df = session.range(60_000).selectExpr(
        "binary(string(if(id % 2 = 0, 0, id))) AS prefix",
        "xxhash64(id) AS shard",
        "if(id = 1, 2, 1) AS width",
    )
    filtered_df = filter_multi_row_blocks(runs_df)
    assert Counter((row.prefix, row.block_width) for row in filtered_df.collect()) == {
        (b"0", 30_000): 30_000,
        (b"1", 2): 1,
    }
    assert "skew=true" in physical_plan(
        filtered_df
    ) and "Broadcast" not in physical_plan(filtered_df)


def test_report_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_rows(data_dir, "documents")
    results = collect_by_id(queries.repeated_passages(spark, data_dir))
    texts = [row["text"] for row in rows]
    for row, (removed_spans, kept_bytes), shared_spans in zip(
        rows, brute_force(texts, 400), brute_force_shared(texts, 51)
    ):
        n_bytes = len(row["text"].encode())
        n_shared = sum(end - start for start, end in shared_spans)
        expected = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_shared,
        )
        assert results[row["doc_id"]][1:] == expected
