import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from sunledger.llm import queries
from sunledger.llm.byte_cnn import PADDING, ByteCNN
from sunledger.llm.language_id import (
    LanguageTrainingConfig,
    _sample_per_language,
    filter_by_language_score,
    predict_language,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    write_corpus,
)
from tests.llm.gradients import assert_gradients_match
from tests.tables import read_rows


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"en": 300, "de": 30, "es": 30}
    rows = [
        {"text": generate_text(60, seed, lang), "lang": lang}
        for lang, n_docs in doc_counts.items()
        for seed in range(n_docs)
    ]
    rows += [
        {"text": generate_text(60, 1), "lang": None},
        {"text": None, "lang": "xx"},
        {"text": "12 34", "lang": "xx"},
    ]
    return train_language_model(
        table(spark, rows), LanguageTrainingConfig(max_documents=60, steps=150)
    )


def predictions(spark, texts, model):
    results = collect_by_id(
        table(spark, documents(texts)).select(
            "doc_id", predict_language(col("text"), model).alias("found")
        )
    )
    return [results[doc_id].found for doc_id in range(len(texts))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = ByteCNN.untrained(3, (1, 2, 4), 5, 3, rng).weights
    network = ByteCNN(
        (1, 2, 4),
        {
            name: rng.normal(0, 0.5, value.shape)
            for name, value in initial_weights.items()
        },
    )
    windows = rng.integers(257, size=(6, 20))
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    assert_gradients_match(
        network.weights, network.gradients(windows, labels), compute_loss
    )


def test_report_is_accurate_on_held_out_documents(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "documents")
    results = collect_by_id(queries.predicted_languages(spark, sample_dir))
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {row.doc_id for row in results.values() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert len(results) == len(rows) and all(
        0 <= row.score <= 1 for row in results.values()
    )
    assert (
        np.mean([results[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        >= 0.97
    )

    for row in held_out:
        row.update(text=generate_text(20, row["doc_id"]), lang="xx")
    rerun_results = collect_by_id(
        queries.predicted_languages(spark, write_corpus(tmp_path, rows))
    )
    for row in (row for row in results.values() if not row.held_out):
        assert rerun_results[row.doc_id][2:] == (
            row.lang_pred,
            pytest.approx(row.score, rel=1e-5),
        )


def test_predictions_match_reference_forward_pass_over_all_windows(spark, model):
    weights = model.network.weights
    stride = model.window_bytes

    def compute_probabilities(window):
        embedded = weights["embedding"][[*window, *[PADDING] * (stride + 4)]]
        pooled = []
        for width in model.network.widths:
            activations = [
                weights[f"filters_{width}"] @ embedded[pos : pos + width].ravel()
                for pos in range(stride)
            ]
            pooled.extend(np.max(activations, axis=0))
        exp_logits = np.exp(
            weights["output"] @ np.maximum(pooled + weights["filter_bias"], 0)
            + weights["output_bias"]
        )
        return exp_logits / exp_logits.sum()

    texts = [
        "A",
        "Ünï " * 32,
        "x" * 128,
        "y" * 129,
        f"{generate_text(400, 1).upper()} {generate_text(500, 2, 'es')}",
    ]
    for text_bytes, prediction in zip(
        (text.encode().lower() for text in texts), predictions(spark, texts, model)
    ):
        windows = [
            text_bytes[start : start + stride + 4]
            for start in range(0, len(text_bytes), stride)
        ]
        mean_probs = sum(
            min(len(window), stride) * compute_probabilities(window)
            for window in windows
        ) / len(text_bytes)
        assert prediction == (
            model.languages[mean_probs.argmax()],
            pytest.approx(mean_probs.max(), rel=1e-4),
        )


def test_ties_resolve_to_first_language(spark, model):
    zeroed_network = replace(
        model.network,
        weights={name: 0 * value for name, value in model.network.weights.items()},
    )
    assert predictions(
        spark, ["any words"], replace(model, network=zeroed_network)
    ) == [("de", pytest.approx(1 / 3))]


def test_downsamples_large_language_to_lowest_hashes_before_sorting(spark):
    input_df = spark.range(60_000).selectExpr(
        "if(id < 30, 'small', 'large') AS lang", "xxhash64(id div 2) AS draw"
    )
    input_rows = set(input_df.collect())
    sampled_rows = sorted(_sample_per_language(input_df, 2000).collect())
    large_lang_rows = [row for row in sampled_rows if row.lang == "large"]
    assert (
        2000 <= len(large_lang_rows) < 3000
        and large_lang_rows == sorted(input_rows)[: len(large_lang_rows)]
    )
    assert sampled_rows[len(large_lang_rows) :] == sorted(
        row for row in input_rows if row.lang == "small"
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        f"{generate_text(3000, 1, 'de')} {generate_text(30_000, 2, 'es')}",
        generate_text(8, "short", "de"),
    ]
    assert model.languages == ("de", "en", "es")
    assert [
        prediction.lang_pred for prediction in predictions(spark, texts, model)
    ] == ["es", "de"]


def test_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predictions(spark, EDGE_CASE_TEXTS, model)
    ):
        assert (
            prediction.lang_pred in model.languages
            if any(map(str.isalpha, text or ""))
            else prediction == ("und", 0)
        )


def test_model_trained_without_labels_predicts_undetermined(spark):
    untrained_model = train_language_model(table(spark, documents(["no label"])))
    assert predictions(spark, ["some words"], untrained_model) == [("und", 0)]


def test_filter_drops_undetermined_and_mixed_language_texts(spark, model):
    mixed_text = " ".join(generate_text(300, 5, lang) for lang in model.languages)
    rows = documents([generate_text(50, "new", "es"), None, "12 34", mixed_text])
    docs_df = table(
        spark, [*rows, rows[0], rows[0] | {"doc_id": None, "lang": "given"}]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted((row.lang, row.doc_id) for row in filtered_df.collect()) == [
        ("es", 0),
        ("es", 0),
        ("given", None),
    ]
