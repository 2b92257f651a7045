"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Inference then runs map-side,
without a shuffle, on every window of every text.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from sunledger.llm.batches import flatten_text_bytes, lengths_to_offsets, ranges
from sunledger.llm.byte_cnn import PADDING, ByteCNN
from sunledger.llm.columns import unpack_rows, pack_row
from sunledger.llm.scratch import store
from sunledger.operators.rows import (
    first_per_key,
    top_n_per_group,
    with_column_no_pushdown,
)
from sunledger.runtime import broadcast_if_small

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 32
_LOWERCASE_TABLE = np.array(list(bytes(range(256)).lower()), np.int16)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network hyperparameters and training sample size.

    Attributes:
        max_documents: Maximum size of the training sample. The sample is hash-based, stratified evenly by
            language, and deduplicated by text.
        windows_per_document: Number of windows taken from each sampled text, evenly spaced over its length.
        window_bytes: Stride between consecutive windows. The widest filter determines their overlap.
    """

    max_documents: int = 4096
    windows_per_document: int = 8
    window_bytes: int = 128
    filter_widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteCNN
    window_bytes: int

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each non-empty text's most likely language and its byte-weighted mean probability."""
        windows = _ByteWindows(texts, self.window_bytes, max(self.network.widths))
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows.starts), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            weighted_probs = (
                self.network.probabilities(windows.cut(batch_slice))
                * windows.own_bytes[batch_slice, None]
            )
            np.add.at(totals, windows.text_no[batch_slice], weighted_probs)
        return totals.argmax(axis=1), totals.max(axis=1) / np.maximum(
            totals.sum(axis=1), 1e-9
        )


def train_language_model(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with a null language or no letters."""
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_docs = valid_docs.select(
        "lang", "text", xxhash64(lit(config.seed), "lang", "text").alias("draw")
    )
    ranked = top_n_per_group(
        _sample_per_language(valid_docs, config.max_documents),
        ["lang"],
        ["draw"],
        config.max_documents,
    )
    sample_keys = store(
        ranked.orderBy("position", "draw").limit(config.max_documents).select("draw"),
        "language-sample",
    )
    sample = first_per_key(
        valid_docs.join(broadcast(sample_keys), "draw", "left_semi"), ["draw"], "lang"
    )

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fractions = (
            np.arange(config.windows_per_document) + 0.5
        ) / config.windows_per_document
        for batch in batches:
            windows = _ByteWindows(
                batch["text"], config.window_bytes, max(config.filter_widths)
            )
            indices = lengths_to_offsets(windows.counts)[:-1, None] + (
                windows.counts[:, None] * fractions
            ).astype(np.int64)
            packed = pa.array(
                [windows.cut(doc_indices).tobytes() for doc_indices in indices],
                pa.binary(),
            )
            yield batch.select(["draw", "lang"]).append_column("windows", packed)

    examples = (
        sample.mapInArrow(sample_windows, "draw long, lang string, windows binary")
        .toArrow()
        .sort_by("draw")
    )
    languages, labels = np.unique(
        np.array(examples["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteCNN.untrained(
        len(languages),
        config.filter_widths,
        config.filters_per_width,
        config.embedding_size,
        rng,
    )
    if len(languages) > 1:
        labels = np.repeat(labels, config.windows_per_document)
        windows = np.frombuffer(
            b"".join(examples["windows"].to_pylist()), np.int16
        ).reshape(len(labels), -1)
        network.fit(windows, labels, config.steps, rng)
    return LanguageModel(tuple(languages), network, config.window_bytes)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the predicted language of the whole text (`lang_pred`) and its probability (`score`).

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model was
    trained on no languages. Ties are broken by language name in code point order.
    """

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        can_predict = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            model.languages
        )
        lang_idx = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if can_predict.any():
            lang_idx[can_predict], scores[can_predict] = model.predict(
                texts.drop_null()
            )
        lang_names = pa.array([*model.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays(
            [lang_names, pa.array(scores)], ["lang_pred", "score"]
        )

    return identify(when(text.rlike(_LETTER), text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a probability of at least `min_score`, preserving all columns.

    A null `lang` is filled with the prediction. Duplicate rows are all kept or all dropped. A model trained on no
    languages cannot score texts, so in that case only texts without letters are dropped and a warning is logged.
    """
    if not model.languages:
        _log.warning(
            "there were no labelled texts to learn from, so every text with a letter is kept"
        )
        return docs.filter(col("text").rlike(_LETTER))
    scored = with_column_no_pushdown(
        docs.select(pack_row()), "found", predict_language(col("row.text"), model)
    )
    filtered = scored.filter(
        (col("found.lang_pred") != UNDETERMINED) & (col("found.score") >= min_score)
    )
    return unpack_rows(filtered, {"lang": coalesce("row.lang", "found.lang_pred")})


def _sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Prefilter each language, whatever its size, to slightly more than `sample_size` of its lowest distinct hashes.

    Spark only pushes window limits of up to 1,000 rows below the shuffle, so without this prefilter it would
    sort an entire language in one task.
    """
    hashes = store(texts.select("lang", "draw").distinct(), "language-draws")
    counts = store(
        hashes.groupBy("lang").agg(count("*").alias("n_texts")), "language-sizes"
    )
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("n_texts")
    return (
        hashes.join(broadcast_if_small(counts), "lang")
        .filter(expected_rank < 1.2 * sample_size + 64)
        .drop("n_texts")
    )


class _ByteWindows:
    """Sliding byte windows over a batch of texts, with ASCII letters lowercased."""

    def __init__(self, texts: pa.Array, stride: int, max_filter_width: int) -> None:
        self._data, offsets = flatten_text_bytes(texts)
        self._places = np.arange(stride + max_filter_width - 1)
        self.counts = -(-np.diff(offsets) // stride)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = offsets[self.text_no] + stride * ranges(
            np.zeros_like(self.counts), self.counts
        )
        self._remaining = offsets[self.text_no + 1] - self.starts
        self.own_bytes = np.minimum(self._remaining, stride)

    def cut(self, indices: slice | np.ndarray) -> np.ndarray:
        values = _LOWERCASE_TABLE[
            self._data.take(self.starts[indices, None] + self._places, mode="clip")
        ]
        values[self._places >= self._remaining[indices, None]] = PADDING
        return values
