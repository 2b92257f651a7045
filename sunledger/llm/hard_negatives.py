"""Mine training triplets for embedding models: an anchor, a positive, and negatives scoring just below the positive.

Vectors are quantized to integers, so scores and ties are exact. Rows are partitioned into shards of bounded size,
and blocks of anchors search each shard with the threshold algorithm (`sorted_lists`): first the shards with the
same label for positives, then all rows for negatives. Only each shard's top-k results are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    forall,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sunledger.llm.scratch import store
from sunledger.llm.sorted_lists import SortedLists
from sunledger.llm.tiles import TiledJoin
from sunledger.operators.rows import first_per_key, top_n_per_group

_MAX_SCORE = np.iinfo(np.int64).max
_MATCHES_SCHEMA = "anchor_id long, window_no long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        n_positives: Number of top-scoring rows with the same label to pair with each anchor, excluding itself.
        n_negatives: Number of rows with a different label to select for each anchor-positive pair.
        min_percent, max_percent: Inclusive range for a negative's score, as a percentage of the positive's score.
        scale: Quantization scale. A component x becomes floor(scale * x).
        shard_values: Approximate number of components per shard and per anchor block. Only affects partitioning.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    shard_values: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.scale) < 1
            or self.min_percent > self.max_percent
        ):
            raise ValueError(
                "the counts and the scale must be positive, and min_percent at most max_percent"
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from rows of `vec_id`, `embedding` and `label`, using rows that match `is_anchor` as anchors.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.
    Scores are inner products with the anchor, ranked in descending order with ties broken by lowest id. A pair
    has fewer rows, or none, if too few negatives fall in its score range. A positive score below zero gives an
    empty range.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Zero and empty
    vectors are included, and shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the
    lowest label and vector. Raises an error if components are large enough that a score might overflow 64 bits.
    """
    quantized = store(
        _quantize_vectors(vectors, is_anchor, config.scale), "rounded-vectors"
    )
    anchors = quantized.filter("is_anchor")

    unbounded_anchors = anchors.withColumn(
        "windows", array(lit([-_MAX_SCORE, _MAX_SCORE]))
    )
    positives = _search_top_k(
        quantized, unbounded_anchors, True, config.n_positives, config.shard_values
    ).select(
        "anchor_id",
        (col("position") - 1).cast("long").alias("window_no"),
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
    )
    positives = store(positives, "positives")

    bounds = array(
        _percent_of_positive_score(config.min_percent, ceil),
        _percent_of_positive_score(config.max_percent, floor),
    )
    sorted_bounds = sort_array(collect_list(struct("window_no", bounds.alias("ends"))))[
        "ends"
    ]
    score_ranges = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        sorted_bounds.alias("windows")
    )
    bounded_anchors = store(anchors.join(score_ranges, "vec_id"), "windows")
    negatives = _search_top_k(
        quantized, bounded_anchors, False, config.n_negatives, config.shard_values
    )
    return negatives.join(positives, ["anchor_id", "window_no"]).select(
        "anchor_id",
        "positive_id",
        col("position").alias("rank"),
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    quantized = vectors.filter(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    ).select(
        col("vec_id").cast("long"),
        "label",
        transform("embedding", lambda value: floor(value.cast("double") * scale)).alias(
            "vector"
        ),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    return first_per_key(quantized, ["vec_id"], "label", "vector", "is_anchor")


def _percent_of_positive_score(
    percent: int, round_fn: Callable[[Column], Column]
) -> Column:
    """Compute a percentage of `positive_score` using exact decimal arithmetic."""
    rounded = round_fn(col("positive_score").cast("decimal(19,0)") * percent / 100)
    return greatest(least(rounded, lit(_MAX_SCORE)), lit(-_MAX_SCORE)).cast("long")


def _search_top_k(
    candidates: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    k: int,
    shard_values: int,
) -> DataFrame:
    """Find the top `k` other rows per score range in each anchor's `windows`, with the same or a different label."""
    join_keys = {"label_hash": xxhash64("label")} if same_label else {}
    join_inputs = candidates.withColumns(join_keys), anchors.withColumns(join_keys)
    tiles = TiledJoin(
        *join_inputs, list(join_keys), "vec_id", size("vector") + 1, shard_values
    )
    matches = tiles.search(
        lambda shard, block: _search_shard(shard, block, same_label, k), _MATCHES_SCHEMA
    )
    return top_n_per_group(
        matches, ["anchor_id", "window_no"], [desc("score"), "vec_id"], k
    )


def _search_shard(
    shard: pa.Table, anchors: pa.Table, same_label: bool, k: int
) -> pa.Table:
    matches = [np.empty((4, 0), np.int64)]
    for group in _group_by_dimension(shard.sort_by("vec_id")):
        dim = max(len(group["vector"][0]), 1)
        vectors = _to_padded_matrix(group["vector"], dim)
        ids = group["vec_id"].to_numpy()
        index = SortedLists(vectors)
        max_abs = np.abs(vectors.astype(np.float64)).max(axis=0)
        for row, anchor_id in enumerate(anchors["vec_id"].to_pylist()):
            anchor = _to_padded_matrix(anchors["vector"].slice(row, 1), dim)[0]
            if np.abs(anchor.astype(np.float64)) @ max_abs >= _MAX_SCORE:
                raise OverflowError(
                    f"the scores of anchor {anchor_id} may not fit 64 bits; choose a lower scale"
                )
            shares_label = pc.equal(group["label"], anchors["label"][row]).to_numpy()
            is_eligible = (shares_label == same_label) & (ids != anchor_id)
            top_k_per_window = index.best(
                anchor, is_eligible, anchors["windows"][row].as_py(), k
            )
            for window_no, (top_idx, scores) in enumerate(top_k_per_window):
                matches.append(
                    np.broadcast_arrays(anchor_id, window_no, ids[top_idx], scores)
                )
    return pa.table(
        list(np.hstack(matches)), names=["anchor_id", "window_no", "vec_id", "score"]
    )


def _group_by_dimension(table: pa.Table) -> list[pa.Table]:
    """Group rows by vector length, so that one long vector doesn't force padding on all the others."""
    lengths = pc.list_value_length(table["vector"])
    return [table.filter(pc.equal(lengths, length)) for length in pc.unique(lengths)]


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix, truncated or zero-padded to `dim` columns."""
    values = (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), len(vectors[0]))[:, :dim]
    )
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[:, : values.shape[1]] = values
    return matrix
