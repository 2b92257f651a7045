"""Score documents with a recurrent language model trained on the corpus itself.

Text is tokenized into ASCII-lowercased words plus an end marker. The network has one output for each of the
most frequent tokens. Out-of-vocabulary (OOV) tokens are predicted by prefix bucket, and the tokens in a bucket
share its probability in proportion to their add-one smoothed counts, so every text has a nonzero probability.

Token counts and training use all training documents. Documents are hash-partitioned into shards and sorted by
hash; each shard trains a replica of the network, and the replicas are averaged after each round. The model
therefore depends only on the documents, not on their partitioning or on the cluster.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sunledger.llm.batches import (
    rebatch_by_text_size,
    flatten_text_bytes,
    lengths_to_offsets,
    ranges,
    tokenize_with_end_markers,
)
from sunledger.llm.columns import text_or_empty
from sunledger.llm.gru import START, RecurrentModel
from sunledger.llm.neural import Adam, Weights
from sunledger.llm.scratch import store

_COUNT_BATCH_BYTES = 16 << 20
_TRAIN_BATCH_BYTES = 8 << 20
_SCORE_BATCH_BYTES = 12 << 20
_MAX_LANES = 512
_MIN_UPDATES_PER_BATCH = 100
_GROUP_BYTES = 2

# Weights are quantized to integer multiples of this step before averaging, so the sum is order-independent.
_WEIGHT_QUANTIZATION_STEP = 2.0**-16


@dataclass(frozen=True)
class ModelTrainingConfig:
    """Network dimensions and training hyperparameters.

    Attributes:
        state_size: Dimension of the hidden state and the embeddings.
        n_classes: Number of output classes for the most frequent tokens, assigned in frequency order.
        n_prefix_classes: Number of output classes for the prefix buckets of all other tokens.
        class_size: Number of outputs per class.
        window: Number of steps in truncated backpropagation. The hidden state carries over between windows.
        first_shard_tokens: Size of the first round's single shard. Each later round doubles the shard count
            and size, so the replicas share a hidden representation before they can diverge.
        max_shard_tokens: Maximum shard size. Once it is reached, only the shard count grows.
        max_broadcast_tokens: Maximum number of token counts broadcast to tasks. Rarer tokens are still
            counted, but are looked up with a join.
        max_broadcast_token_bytes: Longer tokens also use the join, since text without spaces is a single token.
    """

    state_size: int = 16
    n_classes: int = 64
    n_prefix_classes: int = 16
    class_size: int = 64
    window: int = 16
    learning_rate: float = 0.02
    first_shard_tokens: int = 1 << 16
    max_shard_tokens: int = 1 << 26
    max_broadcast_tokens: int = 250_000
    max_broadcast_token_bytes: int = 128
    seed: int = 0

    def rounds(self, n_tokens: int) -> Iterator[tuple[float, int]]:
        """Yield the cumulative fraction of the corpus consumed and the shard count for each training round."""
        consumed = 0
        round_tokens = self.first_shard_tokens
        shard_tokens = self.first_shard_tokens
        while consumed < n_tokens:
            # Merge a small remainder into this round; on its own, its shards would be too small to train on.
            consumed = (
                consumed + round_tokens
                if consumed + 2 * round_tokens <= n_tokens
                else n_tokens
            )
            yield consumed / n_tokens, round_tokens // shard_tokens
            round_tokens = 4 * round_tokens
            shard_tokens = min(2 * shard_tokens, self.max_shard_tokens)


@dataclass(frozen=True)
class SymbolVocabulary:
    """Maps each token to a symbol id: its rank in `listed`, or one of `n_groups` hash buckets if it is OOV."""

    listed: pa.Array
    n_listed: int
    n_groups: int

    def targets(self, tokens: pa.Array) -> np.ndarray:
        """Return the target id of each token. OOV tokens are bucketed by prefix."""
        ranks = _lookup_token_ranks(tokens, self.listed)
        return np.where(
            ranks < self.n_listed,
            ranks,
            self.n_listed + self._group(tokens, from_end=False),
        )

    def inputs_and_targets(
        self, tokens: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return input and target ids for next-token prediction. OOV inputs are bucketed by suffix."""
        targets = self.targets(tokens)
        input_symbols = np.where(
            targets < self.n_listed,
            targets,
            self.n_listed + self._group(tokens, from_end=True),
        )
        inputs = np.roll(START + 1 + input_symbols, 1)
        inputs[offsets[:-1]] = START
        return inputs, targets

    def _group(self, tokens: pa.Array, from_end: bool) -> np.ndarray:
        data, offsets = flatten_text_bytes(tokens)
        hashes = np.zeros(len(tokens), np.uint32)
        lengths = np.diff(offsets)
        for i in range(min(_GROUP_BYTES, len(data))):
            positions = offsets[1:] - 1 - i if from_end else offsets[:-1] + i
            hashes = (
                hashes + data.take(positions, mode="clip") * (i < lengths)
            ) * np.uint32(0x9E3779B1)
        return ((hashes >> 8) % self.n_groups).astype(np.int32)


@dataclass(frozen=True)
class CorpusModel:
    """A trained language model with its vocabulary and token counts.

    Attributes:
        masses: Sum of add-one smoothed token counts per output. Each OOV bucket also includes one unseen token.
        counts: Every training `token` with its `count`. The end-of-text marker is the empty string.
        common: Broadcast Arrow batch of the most frequent short tokens in `counts`, by descending count.
        n_tokens: Total number of training tokens.
        n_distinct: Number of distinct training tokens.
    """

    network: RecurrentModel
    symbols: SymbolVocabulary
    masses: np.ndarray
    counts: DataFrame
    common: Broadcast
    n_tokens: int
    n_distinct: int

    @property
    def coverage(self) -> float:
        """The fraction of training tokens that are in the network's vocabulary."""
        vocab_size = len(self.symbols.listed)
        return (self.masses[:vocab_size].sum() - vocab_size) / max(self.n_tokens, 1)


def train_corpus_model(
    docs: DataFrame, config: ModelTrainingConfig = ModelTrainingConfig()
) -> CorpusModel:
    """Count tokens and train for one epoch on the full texts. Null text is treated as empty; duplicates are kept."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts = store(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    n_tokens, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    is_short = octet_length("token") <= config.max_broadcast_token_bytes
    common_counts = _most_frequent_tokens(
        counts.filter(is_short), config.max_broadcast_tokens
    )

    n_listed, n_groups = (
        n * config.class_size for n in (config.n_classes, config.n_prefix_classes)
    )
    vocab = SymbolVocabulary(
        common_counts["token"].take(np.arange(min(n_listed, len(common_counts)))),
        n_listed,
        n_groups,
    )
    masses = _compute_symbol_masses(counts, vocab)
    rng = np.random.default_rng(config.seed)
    masses_by_class = masses.reshape(-1, config.class_size)
    network = RecurrentModel.untrained(
        masses_by_class, START + 1 + len(masses), config.state_size, rng
    )
    for shards in _deal(texts, list(config.rounds(n_tokens)), config.seed):
        network = _train_round(shards, network, vocab, config)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_counts)
    return CorpusModel(
        network, vocab, masses, counts, broadcast_counts, n_tokens, n_distinct
    )


def score_documents(
    docs: DataFrame, model: CorpusModel, keep_cols: Iterable[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return one row per input row with `keep_cols`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the model's log10 probability of the full text, without truncation: the hidden state carries from
    the first token to the last. `base_score` is the equivalent under an add-one smoothed unigram baseline, and
    `n_known` is the number of tokens seen in training. Null text is treated as empty, so its only token is the
    end marker. Duplicate rows and rows with a null id are scored like any other.
    """
    texts = docs.select(struct(*keep_cols).alias("kept"), text_or_empty().alias("text"))
    network = model.network
    vocab = model.symbols
    masses = model.masses
    broadcast_counts = model.common

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SCORE_BATCH_BYTES):
            yield _score_batch(batch, network, vocab, masses, broadcast_counts.value)

    partial_scores_ddl = (
        "n_tokens long, per_mass double, common double, rare array<string>"
    )
    scored = texts.mapInArrow(
        score_partition,
        StructType([texts.schema["kept"], *StructType.fromDDL(partial_scores_ddl)]),
    )
    scored = store(scored.withColumn("row_no", monotonically_increasing_id()), "scores")
    rare_stats = (
        scored.select("row_no", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row_no")
        .agg(count("*").alias("n_seen"), F.sum(log10(col("count") + 1)).alias("seen"))
    )
    joined = (
        scored.withColumn("rare", size("rare"))
        .join(rare_stats, "row_no", "left")
        .fillna(0, ["n_seen", "seen"])
    )
    log_count_sum = col("common") + col("seen")
    total_mass = model.n_tokens + model.n_distinct + 1
    return joined.select(
        "kept.*",
        "n_tokens",
        (col("n_tokens") - col("rare") + col("n_seen")).alias("n_known"),
        (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (log_count_sum + col("per_mass")).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        yield pa.record_batch(
            pc.value_counts(tokenize_with_end_markers(batch["text"])[0]).flatten(),
            names=["token", "count"],
        )


def _most_frequent_tokens(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Return up to `limit` tokens by descending count. Tied tokens are either all included or all excluded."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("tokens"))
        .orderBy(desc("count"))
        .limit(limit)
    )
    histogram = histogram.withColumn(
        "tokens", F.sum("tokens").over(Window.orderBy(desc("count")))
    )
    min_count = histogram.filter(col("tokens") <= limit).agg(F.min("count")).first()[0]
    table = counts.filter(col("count") >= lit(min_count)).toArrow()
    table = table.sort_by([("count", "descending"), ("token", "ascending")])
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def _lookup_token_ranks(tokens: pa.Array, ranked_tokens: pa.Array) -> np.ndarray:
    """Return each token's index in `ranked_tokens`, or the int32 maximum if it is missing."""
    return (
        pc.index_in(tokens, ranked_tokens).fill_null(np.iinfo(np.int32).max).to_numpy()
    )


def _compute_symbol_masses(counts: DataFrame, vocab: SymbolVocabulary) -> np.ndarray:
    def encode_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"target": vocab.targets(batch["token"]), "count": batch["count"]}
            )

    targets = counts.mapInArrow(encode_targets, "target int, count long")
    sums = (
        targets.groupBy("target").agg(F.sum(col("count") + 1).alias("mass")).toArrow()
    )
    masses = np.repeat([0.0, 1.0], [vocab.n_listed, vocab.n_groups])
    masses[sums["target"].to_numpy()] += sums["mass"].to_numpy()
    return masses


def _deal(
    texts: DataFrame, rounds: list[tuple[float, int]], seed: int
) -> Iterator[DataFrame]:
    """Yield each training round's texts, with one partition per shard, sorted by hash within partitions."""
    hash_fraction = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 52)) / (1 << 52)
    starts = [0.0, *(end for end, _ in rounds)]
    # All but the last two rounds are small. Materialize their texts to avoid a full corpus scan per round.
    early_texts = (
        store(texts.filter(hash_fraction < starts[-3]), "early-texts")
        if len(rounds) > 3
        else texts
    )
    for i, (end, n_shards) in enumerate(rounds):
        round_texts = (texts if i >= len(rounds) - 2 else early_texts).filter(
            (hash_fraction >= starts[i]) & (hash_fraction < end)
        )
        hashed = round_texts.select(
            xxhash64("doc_id", "text", lit(seed)).alias("draw"), "text"
        )
        sharded = hashed.repartitionById(
            n_shards, pmod("draw", lit(n_shards)).cast("int")
        )
        yield sharded.sortWithinPartitions("draw").select("text")


def _train_round(
    shards: DataFrame,
    network: RecurrentModel,
    vocab: SymbolVocabulary,
    config: ModelTrainingConfig,
) -> RecurrentModel:
    """Train one replica of the network per shard and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_tokens = _train_replica(network, batches, vocab, config)
        if n_tokens:
            params = _flatten_weights(weights).astype(np.float64)
            shard_weight = -(-n_tokens // 1000)
            weighted = (
                np.rint(params / _WEIGHT_QUANTIZATION_STEP).astype(np.int64)
                * shard_weight
            )
            yield pa.record_batch(
                {
                    "place": np.arange(len(params)),
                    "sum": weighted,
                    "votes": np.full(len(params), shard_weight),
                }
            )

    replicas = shards.mapInArrow(train_partition, "place long, sum long, votes long")
    means = replicas.groupBy("place").agg(
        (F.sum("sum") / F.sum("votes") * _WEIGHT_QUANTIZATION_STEP).alias("mean")
    )
    means = store(means, "weights").toArrow()
    if not len(means):
        return network
    params = means.sort_by("place")["mean"].to_numpy().astype(np.float32)
    parts = np.split(
        params, np.cumsum([value.size for value in network.weights.values()])[:-1]
    )
    return RecurrentModel(
        {
            name: part.reshape(old.shape)
            for (name, old), part in zip(network.weights.items(), parts)
        }
    )


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([value.ravel() for value in weights.values()])


def _train_replica(
    network: RecurrentModel,
    batches: Iterator[pa.RecordBatch],
    vocab: SymbolVocabulary,
    config: ModelTrainingConfig,
) -> tuple[Weights, int]:
    """Train with truncated backpropagation and return a moving average of the weights and the token count."""
    network = RecurrentModel(
        {name: value.copy() for name, value in network.weights.items()}
    )
    avg_weights = {name: value.copy() for name, value in network.weights.items()}
    optimizer, n_tokens = Adam(network.weights), 0
    for batch in rebatch_by_text_size(batches, _TRAIN_BATCH_BYTES):
        tokens, offsets = tokenize_with_end_markers(batch["text"])
        stream = vocab.inputs_and_targets(tokens, offsets)
        # Split the token stream into equal-length lanes (parallel sequences), wrapping around to pad the last.
        n_lanes = int(
            np.clip(
                len(tokens) // (config.window * _MIN_UPDATES_PER_BATCH), 16, _MAX_LANES
            )
        )
        inputs, targets = (
            np.resize(ids, (n_lanes, -(-len(tokens) // n_lanes))).T.copy()
            for ids in stream
        )
        state = network.blank_state(n_lanes)
        learning_rate = config.learning_rate * (n_lanes / _MAX_LANES) ** 0.25
        for start in range(0, len(inputs), config.window):
            window = slice(start, start + config.window)
            gradients, state = network.gradients(inputs[window], targets[window], state)
            optimizer.step(gradients, learning_rate)
            for name, value in avg_weights.items():
                value += (network.weights[name] - value) * (5 / (optimizer.steps + 4))
        n_tokens += len(tokens)
    return avg_weights, n_tokens


def _score_batch(
    batch: pa.RecordBatch,
    network: RecurrentModel,
    vocab: SymbolVocabulary,
    masses: np.ndarray,
    common_counts: pa.RecordBatch,
) -> pa.RecordBatch:
    """Compute per-document sums of log10(output probability / mass) and, for common tokens, log10(count + 1).

    Tokens missing from `common_counts` are returned in the `rare` column.
    """
    tokens, offsets = tokenize_with_end_markers(batch["text"])
    ranks, (inputs, targets) = _lookup_token_ranks(
        tokens, common_counts["token"]
    ), vocab.inputs_and_targets(tokens, offsets)
    is_rare = ranks >= len(common_counts)

    def sum_per_doc(values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1], dtype=dtype)

    log_probs = _compute_log_probabilities(network, inputs, targets, np.diff(offsets))
    return pa.record_batch(
        {
            "kept": batch["kept"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "per_mass": sum_per_doc(log_probs) / math.log(10)
            - sum_per_doc(np.log10(masses.clip(min=1))[targets]),
            "common": sum_per_doc(
                np.log10(np.append(common_counts["count"].to_numpy(), 0) + 1.0).take(
                    ranks, mode="clip"
                )
            ),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_doc(is_rare, np.int64)),
                tokens.filter(is_rare),
            ),
        }
    )


def _compute_log_probabilities(
    network: RecurrentModel,
    inputs: np.ndarray,
    targets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return per-token log probabilities. Each document is packed into one lane, so its state spans windows."""
    n_lanes = int(min(-(-lengths.sum() // lengths.max()), _MAX_LANES))
    load_heap = [(0, lane) for lane in range(n_lanes)]
    doc_lanes = np.empty_like(lengths)
    doc_starts = np.empty_like(lengths)
    for doc_index in np.argsort(-lengths, kind="stable"):
        doc_starts[doc_index], doc_lanes[doc_index] = load, lane = load_heap[0]
        heapq.heapreplace(load_heap, (load + int(lengths[doc_index]), lane))
    n_steps = max(load_heap)[0]
    positions = ranges(doc_lanes.astype(np.int64) * n_steps + doc_starts, lengths)
    packed_inputs, packed_targets = np.zeros((2, n_lanes, n_steps), np.int32)
    packed_inputs.ravel()[positions], packed_targets.ravel()[positions] = (
        inputs,
        targets,
    )

    log_probs = np.empty((n_lanes, n_steps), np.float32)
    state = network.blank_state(n_lanes)
    window_size = 8192 // n_lanes
    for start in range(0, n_steps, window_size):
        window = slice(start, start + window_size)
        window_log_probs, state = network.log_probabilities(
            packed_inputs.T[window].copy(), packed_targets.T[window].copy(), state
        )
        log_probs[:, window] = window_log_probs.T
    return log_probs.ravel()[positions]
