import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunledger.llm import queries
from sunledger.llm.packing import decompose_documents, pack
from sunledger.llm.tokens import BatchEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.tables import read_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "a",
    "Word",
    "'s",
    "'",
    "é",
    "1",
    ".",
    "<|endoftext|>",
]
FRAGMENTS += ["%", "|", "×", "'re", "\r\n", "\x0b", "\u3000", "字"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_single_text_encoding(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = BatchEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_sequences_have_power_of_two_lengths_and_reconstruct_documents(spark, ids_of):
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(size, size) for size in (3, 40, 41, 500, 20_000)),
        ]
    )
    rows += [{"doc_id": None, "text": "no id"}]
    sequences = pack(
        table(spark, rows * 2),
        queries.default_tokenizer_file(),
        end_id=1,
        max_length=64,
    ).collect()
    assert sorted(seq.sequence_id for seq in sequences) == list(range(len(sequences)))
    lengths = [seq.length for seq in sorted(sequences, key=lambda seq: seq.sequence_id)]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) == {
        64,
        32,
        16,
        8,
        4,
        2,
        1,
    }
    assert Counter(seq.batch_no for seq in sequences if seq.length == 64)[0] == 1024
    for row in rows:
        doc_sequences = sorted(
            (seq for seq in sequences if seq.doc_id == row["doc_id"]),
            key=lambda seq: seq.start,
        )
        ids = ids_of(row["text"])
        assert len(doc_sequences) == 2 * (len(ids) // 64 + (len(ids) % 64).bit_count())
        assert (
            np.frombuffer(
                b"".join(seq.ids for seq in doc_sequences[::2]), "<u4"
            ).tolist()
            == ids
        )


def test_seeded_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(size, size) for size in (3, 40, 41, 500, 5000)),
        ]
    )
    rows += [
        rows[-2],
        {"doc_id": None, "text": "no id"},
        {"doc_id": None, "text": "no ID"},
    ]

    def collect_sequences(docs_df, seed):
        packed_df = pack(
            docs_df,
            queries.default_tokenizer_file(),
            end_id=1,
            max_length=64,
            seed=seed,
        )
        return sorted(packed_df.collect(), key=lambda seq: seq.sequence_id)

    baseline, reseeded = (
        collect_sequences(table(spark, rows).coalesce(1), seed) for seed in (1, 2)
    )
    assert (
        baseline
        == collect_sequences(table(spark, rows[::-1]).repartition(5), 1)
        != reseeded
    )
    assert Counter(seq[:5] for seq in baseline) == Counter(seq[:5] for seq in reseeded)
    assert [seq.sequence_id for seq in baseline] == list(range(len(baseline)))


def test_packed_sequences_report_matches_tokenized_sample_corpus(
    spark, data_root, ids_of
):
    data_dir = str(data_root / "sf0.001")
    sequences_by_doc = defaultdict(list)
    for seq in queries.packed_sequences(spark, data_dir).collect():
        sequences_by_doc[seq.doc_id].append(seq)
    for row in read_rows(data_dir, "documents"):
        ids = np.array(ids_of(row["text"]), "<u4")
        position = 0
        for seq in sorted(sequences_by_doc[row["doc_id"]]):
            assert (seq.start, seq.doc_tokens, seq.offset) == (position, len(ids), 0)
            assert (
                seq.ids_crc32 == zlib.crc32(ids[position : position + seq.length])
                and seq.length <= 2048
            )
            position += seq.length
        assert position == len(ids)


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        decompose_documents(
            table(spark, []),
            queries.default_tokenizer_file(),
            end_id=1,
            max_length=1000,
        )
