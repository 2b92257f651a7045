from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from sunledger.llm import queries
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    write_corpus,
)

REPORTS = (
    queries.personal_data_spans,
    queries.repeated_passages,
    queries.source_mix,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.quality_verdicts,
    queries.nearest_embeddings,
    queries.predicted_languages,
    queries.archived_captures,
    queries.license_labels,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        {
            "doc_id": 10 + n,
            "text": generate_text(120, n, lang),
            "lang": lang,
            "source": source,
        }
        for n, (lang, source) in enumerate(
            [("en", "a"), ("de", "a"), ("en", "a"), ("de", None)] * 10
        )
    ]
    # The email address is synthetic test data.
    rows += documents(
        [None, "12 34", f"{generate_text(100, 'mail')} jo@mail.example"],
        lang="en",
        source="a",
    )
    rows += [
        rows[0],
        rows[1] | {"doc_id": 100},
        rows[2] | {"doc_id": 101, "text": rows[2]["text"] + " more"},
    ]
    docs_df = input_df = table(spark, rows)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    deduped_ids = Counter([2, *range(10, 50)])
    assert id_counts["language_id"] == deduped_ids + Counter([10, 100, 101])
    assert id_counts["near_dedup"] == id_counts["pii"] == deduped_ids
    assert (
        id_counts["mixing"].keys() == deduped_ids.keys()
        and 60 <= id_counts["mixing"].total() <= 63
    )
    assert (
        Counter(row.doc_id for row in docs_df.filter("start = 0").collect())
        == id_counts["mixing"]
    )
    sequences = (
        docs_df.filter("doc_id = 2")
        .select("start", "ids")
        .distinct()
        .orderBy("start")
        .collect()
    )
    tokens = np.frombuffer(b"".join(seq.ids for seq in sequences), "<u4").tolist()
    assert (
        Tokenizer.from_file(queries.default_tokenizer_file()).decode(tokens[:-1])
        == f"{generate_text(100, 'mail')} [EMAIL]"
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = (corpus_pipeline.run, *REPORTS)
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(pool.map(lambda job: job(spark, data_dir).collect(), jobs)) == [
            []
        ] * len(jobs)


def test_language_id_keeps_valid_texts_in_unlabelled_corpus(spark, tmp_path):
    rows = documents(
        [generate_text(50, 1), generate_text(50, 2, "de"), None, "12 34"], source="a"
    )
    assert sorted(
        collect_by_id(
            corpus_pipeline.identify_languages(spark, table(spark, rows), str(tmp_path))
        )
    ) == [0, 1]


def test_each_stage_handles_null_empty_and_very_long_texts(spark, tmp_path):
    rows = documents([None, "", generate_text(150_000, "long")], lang="en", source="a")
    docs_df = table(
        spark,
        [
            *rows,
            {"doc_id": 3, "text": generate_text(150_000, "long", "de"), "lang": "de"},
        ],
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        *stage_outputs, packed = pool.map(
            lambda stage: collect_by_id(stage[1](spark, docs_df, str(tmp_path))),
            corpus_pipeline.STAGES,
        )
    assert [sorted(output) for output in stage_outputs] == [[2, 3], *[[0, 1, 2, 3]] * 3]
    assert all(
        output[row["doc_id"]].text == row["text"]
        for output in stage_outputs
        for row in rows
        if row["doc_id"] in output
    )
    assert (
        packed[0].doc_tokens == packed[1].doc_tokens == 1
        and packed[2].doc_tokens > 150_000
    )
