"""Approximate maximum inner product search over learned partitions.

Routers (`routing`) are fitted on bounded samples and assign every vector to a partition. Each query probes the
partitions with the highest score (expected matches relative to partition size) and searches them exhaustively.
The score threshold, `min_promise`, is calibrated against brute-force search. Partitions are joined with their
queries in tiles of bounded size, so a skewed partition is spread over many tasks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    size,
    xxhash64,
)

from sunledger.llm.batches import positions_within_runs
from sunledger.llm.routing import PartitionModel, Router
from sunledger.llm.scratch import PickleByValue, store
from sunledger.llm.tiles import TiledJoin
from sunledger.operators.rows import first_per_key, top_n_per_group

_MATCHES_SCHEMA = "query_id long, vec_id long, partition int, score double"
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class IndexConfig:
    """Size limits for a vector index.

    Attributes:
        sample_size: Maximum number of training vectors per router, sampled by hash. All vectors are indexed.
        fan_out: Maximum number of partitions per router. The target partition count is sqrt(n_vectors) / 4;
            if that exceeds this limit, each top-level partition gets its own router.
        max_spaces: Number of most frequent dimensions that get routers. Any other uses a single partition.
        tile_size: Approximate number of vectors, and of queries, per tile.
        calibration_queries: Maximum number of queries, sampled by hash, used to measure recall against brute force.
    """

    sample_size: int = 16_384
    fan_out: int = 256
    max_spaces: int = 4
    tile_size: int = 4096
    calibration_queries: int = 256
    seed: int = 0


class _PartitionedSpace(NamedTuple):
    """The partition model for vectors of one dimension, with partition ids starting at `first`."""

    partitioning: PartitionModel
    first: int


class VectorIndex:
    """A vector index over a DataFrame with `vec_id` and `embedding` columns.

    Queries are only compared with vectors of the same dimension. Indexed rows and queries are dropped if the id
    is null, the vector is null, empty or zero, or any component is null or non-finite. Rows are deduplicated by
    id, keeping the vector that sorts first. An empty index returns no matches.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexConfig = IndexConfig()
    ) -> None:
        self.settings = settings
        valid_vectors = store(_select_valid_vectors(vectors), "vectors")
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("dimension")
        ).count()
        models = {
            dimension: self._fit(
                valid_vectors.filter(size("embedding") == dimension), count
            )
            for dimension, count in dimension_counts.orderBy(
                desc("count"), "dimension"
            ).take(settings.max_spaces)
        }
        *offsets, self.n_partitions = accumulate(
            (model.n_partitions for model in models.values()), initial=0
        )
        spaces = dict(zip(models, map(_PartitionedSpace, models.values(), offsets)))
        self._spaces = vectors.sparkSession.sparkContext.broadcast(
            PickleByValue(spaces)
        )
        self.rows = store(
            valid_vectors.withColumn("partition", self._home()), "vector-index"
        )
        sizes = dict(
            self.rows.filter(col("partition") >= 0)
            .groupBy("partition")
            .count()
            .collect()
        )
        self._sizes = np.array(
            [sizes.get(partition, 0) for partition in range(self.n_partitions)]
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.95,
        probes: int | None = None,
    ) -> DataFrame:
        """Find each query's top `k` matches in the partitions selected by `route`, excluding its own id.

        Returns `query_id`, `rank` (1-based, with ties broken by lowest id), `vec_id` and `score`, the inner
        product in double precision.
        """
        matches = self._nearest(self.route(queries, k, min_recall, probes), k)
        return matches.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def route(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.95,
        probes: int | None = None,
    ) -> DataFrame:
        """Return each query with the `partitions` to probe and the `share` of same-dimension vectors they hold.

        Selects the top `probes` partitions if given, otherwise all that meet the score threshold calibrated for
        `min_recall`. More partitions are added as needed to cover `k` rows besides the query itself.
        """
        queries = store(_select_valid_vectors(queries), "queries")
        return self._routed(
            queries,
            k,
            math.inf if probes else self._calibrate(queries, k, min_recall),
            probes or 0,
        )

    def _draw(self, df: DataFrame, n_rows: Column | int, sample_size: int) -> DataFrame:
        """Sample slightly more than `sample_size` rows, keeping those with the lowest hash value (`draw`)."""
        uniform_hash = pmod(
            xxhash64(lit(self.settings.seed), "vec_id"), lit(1 << 52)
        ) / (1 << 52)
        return df.withColumn("draw", uniform_hash).filter(
            col("draw") * n_rows < 1.2 * sample_size + 64
        )

    def _fit(self, vectors: DataFrame, n_vectors: int) -> PartitionModel:
        sample_size = self.settings.sample_size
        fan_out = self.settings.fan_out
        seed = self.settings.seed
        target_partitions = math.ceil(math.sqrt(n_vectors) / 4)
        width = (
            target_partitions
            if target_partitions <= fan_out
            else min(math.ceil(math.sqrt(target_partitions)), fan_out)
        )

        def fit_router(sample: pa.Table) -> Router:
            training_rows = sample.sort_by(
                [("draw", "ascending"), ("vec_id", "ascending")]
            ).slice(0, sample_size)
            return Router.fit(_to_matrix(training_rows["embedding"]), width, seed)

        top_router = fit_router(self._draw(vectors, n_vectors, sample_size).toArrow())
        if target_partitions <= fan_out:
            return PartitionModel(top_router)

        @arrow_udf("long")
        def assign_parent_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(top_router.homes(_to_matrix(embeddings)))

        def fit_child_router(sample: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": sample["part"][:1],
                    "router": [pickle.dumps(tuple(fit_router(sample)))],
                }
            )

        assigned = store(
            vectors.withColumn("part", assign_parent_partition("embedding")), "parts"
        )
        counts = dict(assigned.groupBy("part").count().collect())
        samples = self._draw(
            assigned,
            lit([counts.get(parent_id, 0) for parent_id in range(width)])[col("part")],
            sample_size,
        )
        routers = (
            samples.groupBy("part")
            .applyInArrow(fit_child_router, "part long, router binary")
            .collect()
        )
        return PartitionModel(
            top_router,
            {parent_id: Router(*pickle.loads(router)) for parent_id, router in routers},
            width,
        )

    def _home(self) -> Column:
        spaces = self._spaces

        @arrow_udf("int")
        def assign_partition(embeddings: pa.Array) -> pa.Array:
            partition_ids = _fallback_partitions(embeddings)
            for row_indices, vectors, space in _batch_by_space(
                embeddings, spaces.value
            ):
                partition_ids[row_indices] = space.first + space.partitioning.homes(
                    vectors
                )
            return pa.array(partition_ids)

        return assign_partition("embedding")

    def _routed(
        self, queries: DataFrame, k: int, min_promise: float, probes: int
    ) -> DataFrame:
        spaces = self._spaces
        partition_sizes = self._sizes

        @arrow_udf("partitions array<int>, share double")
        def select_partitions(embeddings: pa.Array) -> pa.Array:
            routes = list(_fallback_partitions(embeddings)[:, None])
            scan_fractions = np.ones(len(embeddings))
            for row_indices, vectors, space in _batch_by_space(
                embeddings, spaces.value
            ):
                sizes = partition_sizes[
                    space.first : space.first + space.partitioning.n_partitions
                ]
                for row_idx, scores in zip(
                    row_indices, _score_partitions(vectors, space, partition_sizes)
                ):
                    ranked = np.argsort(-scores, kind="stable").astype(np.int32)
                    min_probes = np.searchsorted(np.cumsum(sizes[ranked]), k + 1) + 1
                    selected = ranked[
                        : max(probes, min_probes, np.sum(scores >= min_promise))
                    ]
                    routes[row_idx], scan_fractions[row_idx] = (
                        space.first + selected,
                        sizes[selected].sum() / sizes.sum(),
                    )
            return pa.StructArray.from_arrays(
                [pa.array(routes, pa.list_(pa.int32())), scan_fractions],
                ["partitions", "share"],
            )

        return store(
            queries.select("*", select_partitions("embedding").alias("way")).select(
                *queries.columns, "way.*"
            ),
            "routes",
        )

    def _calibrate(self, queries: DataFrame, k: int, min_recall: float) -> float:
        """Return the partition score threshold that reaches `min_recall` on a sample of the queries."""
        spaces = self._spaces
        partition_sizes = self._sizes
        sample_size = self.settings.calibration_queries

        @arrow_udf("double")
        def score_partition(embeddings: pa.Array, partitions: pa.Array) -> pa.Array:
            scores = np.empty(len(embeddings))
            for row_indices, vectors, space in _batch_by_space(
                embeddings, spaces.value
            ):
                local_ids = partitions.to_numpy()[row_indices] - space.first
                scores[row_indices] = _score_partitions(
                    vectors, space, partition_sizes
                )[np.arange(len(row_indices)), local_ids]
            return pa.array(scores)

        sample = (
            self._draw(queries, queries.count(), sample_size)
            .orderBy("draw", "vec_id")
            .limit(sample_size)
        )
        sample = self._routed(sample, k, min_promise=0, probes=0)
        query_embeddings = broadcast(
            sample.select(col("vec_id").alias("query_id"), "embedding")
        )
        ground_truth = (
            self._nearest(sample, k)
            .filter(col("partition") >= 0)
            .join(query_embeddings, "query_id")
        )
        return (
            ground_truth.agg(
                percentile(score_partition("embedding", "partition"), 1 - min_recall)
            ).first()[0]
            or 0
        )

    def _nearest(self, routed_queries: DataFrame, k: int) -> DataFrame:
        probe_df = routed_queries.select(
            "vec_id", "embedding", explode("partitions").alias("partition")
        )
        tiles = TiledJoin(
            self.rows,
            probe_df,
            ["partition"],
            "vec_id",
            lit(1),
            self.settings.tile_size,
        )
        matches = tiles.search(
            lambda candidates, queries: _rerank(candidates, queries, k), _MATCHES_SCHEMA
        )
        return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull()
    )
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    valid_vectors = valid_vectors.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    return first_per_key(valid_vectors, ["vec_id"], "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _fallback_partitions(embeddings: pa.Array) -> np.ndarray:
    """Return each vector's negated dimension, used as its partition id when that dimension has no router."""
    return -pc.list_value_length(embeddings).to_numpy().astype(np.int32)


def _batch_by_space(
    embeddings: pa.Array, spaces: Mapping[int, _PartitionedSpace]
) -> Iterator[tuple[np.ndarray, np.ndarray, _PartitionedSpace]]:
    """Yield batches of (row indices, vectors, space) for each partitioned space."""
    for dimension, space in spaces.items():
        matching_indices = np.flatnonzero(
            _fallback_partitions(embeddings) == -dimension
        )
        for start in range(0, len(matching_indices), _QUERIES_PER_BATCH):
            row_indices = matching_indices[start : start + _QUERIES_PER_BATCH]
            yield row_indices, _to_matrix(embeddings.take(row_indices)), space


def _score_partitions(
    queries: np.ndarray, space: _PartitionedSpace, partition_sizes: np.ndarray
) -> np.ndarray:
    """Score each partition per query as its expected fraction of top matches divided by its fraction of vectors."""
    sizes = partition_sizes[space.first : space.first + space.partitioning.n_partitions]
    return (
        space.partitioning.chances(queries)
        * (sizes > 0)
        * sizes.sum()
        / sizes.clip(min=1)
    )


def _rerank(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches among a tile's vectors."""
    candidates = candidates.sort_by("vec_id")
    ids, vectors = candidates["vec_id"].to_numpy(), _to_matrix(candidates["embedding"])
    # Among duplicate vectors, only the lowest ids can rank. Keep k + 1, since one may be the query's own id.
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    group_order = np.argsort(group_ids, kind="stable")
    eligible_indices = group_order[positions_within_runs(group_ids[group_order]) <= k]
    ids, vectors = ids[eligible_indices], vectors[eligible_indices]
    batches = queries.combine_chunks().to_batches(_QUERIES_PER_BATCH)
    matches = [
        _top_k_pairs(
            batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"]), ids, vectors, k
        )
        for batch in batches
    ]
    query_ids, vec_ids, scores = map(np.concatenate, zip(*matches))
    partition = pa.repeat(candidates["partition"][0], len(scores))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": vec_ids,
            "partition": partition,
            "score": scores,
        }
    )


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top `k` matches.

    Rounding in matrix multiplication varies by position, so it is only used to select candidates. Their scores
    are then summed in component order, so that ties break consistently across tiles.
    """
    approx_scores = queries @ vectors.T
    cutoff_rank = min(k + 1, len(vec_ids))
    tolerance = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    is_pruned = (
        approx_scores
        < (
            np.partition(approx_scores, -cutoff_rank, axis=1)[:, -cutoff_rank]
            - tolerance
        )[:, None]
    )
    query_indices, vector_indices = np.nonzero(
        ~is_pruned & (query_ids[:, None] != vec_ids)
    )
    scores = np.zeros(len(query_indices))
    for query_values, vector_values in zip(queries.T, vectors.T):
        scores += query_values[query_indices] * vector_values[vector_indices]
    order = np.lexsort((vec_ids[vector_indices], -scores, query_indices))
    top_k = order[positions_within_runs(query_indices[order]) < k]
    return (
        query_ids[query_indices[top_k]],
        vec_ids[vector_indices[top_k]],
        scores[top_k],
    )
