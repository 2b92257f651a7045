"""Resample the sources of a corpus to target weights, with a cap on the number of epochs per source.

Capped water-filling assigns each source a target size, which is met with a number of full epochs plus a
partial epoch sampled in seeded hash order. The plan has one row per source, so applying it does not
shuffle the text. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from sunledger.llm.columns import unpack_rows, text_or_empty, pack_row, word_count
from sunledger.llm.scratch import store
from sunledger.operators.ordered import with_row_number
from sunledger.operators.rows import join_null_safe
from sunledger.runtime import broadcast_if_small

# Each source is split into 2 ** 12 buckets by the leading bits of the sampling hash (`draw`).
_DRAW_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Configuration of the target source mix. Sizes are measured in words.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get zero; or a sequence of weights
            assigned round-robin to the sources, sorted by code point with nulls last.
        total_share: Target size of the mix as a fraction of the corpus size.
        max_epochs: Maximum amount sampled from a source, as a multiple of its size.
        seed: Seed for sampling the documents in partial epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_repeats(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row with `doc_id`, `size`, `source_size`, `target`, `taken`, `repeats` and `source`.

    Documents are never split, so a source deviates from its target by at most half a document. If the requested
    size exceeds the combined caps, every source with a positive weight is sampled up to its cap.

    Null text has size 0, and sources with no words are not sampled. Long text is counted and sampled in full,
    even if it dominates its source. Null is treated as a separate source. Duplicate rows each count toward the
    size and are selected or skipped together, as are rows with a null id and equal size. The result is
    independent of partitioning and row order.
    """
    sizes = store(docs.select(*_doc_size_columns()), "sizes")
    planned = _with_repeats(sizes, _plan_source_epochs(sizes, config), config)
    sampled_size = (col("repeats") * col("size")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_size, "repeats", "source"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row the number of times given by `plan_repeats`, keeping all columns."""
    plan = _plan_source_epochs(
        store(docs.select(*_doc_size_columns()), "sizes"), config
    )
    planned = _with_repeats(docs.select(*_doc_size_columns(), pack_row()), plan, config)
    return unpack_rows(planned.select("row", explode(array_repeat(lit(0), "repeats"))))


def water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add a `target` column to a materialized DataFrame with `source_size` and `weight` columns.

    Each target is a shared level times the source's weight, clamped to its cap. Clamping a source
    raises the level for the others, so this iterates until no additional sources are clamped.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, None
    while True:
        is_clamped = cap <= level * weight
        totals = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_clamped, col("source_size")).otherwise(0)).alias(
                "clamped_size"
            ),
            F.sum(when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.n_clamped == n_clamped or not totals.free_weight:
            return sources.withColumn("target", least(cap, level * weight))
        n_clamped = totals.n_clamped
        level = max(
            level,
            (total_share * totals.size - max_epochs * totals.clamped_size)
            / totals.free_weight,
        )


def _doc_size_columns() -> list[Column]:
    return [col("doc_id"), col("source"), word_count(text_or_empty()).alias("size")]


def _draw(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "size")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    flagged = sources.withColumns({"corpus": lit(True), "is_null": isnull("source")})
    ranked = with_row_number(flagged, ["corpus"], ["is_null", "source"])
    round_robin_weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, round_robin_weight.alias("weight"))


def _plan_source_epochs(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's `source_size`, `target`, full `epochs` and partial-epoch hash cutoff (`last_draw`)."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(
        store(_with_weights(sources, config.weights), "sources"),
        config.total_share,
        config.max_epochs,
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    targets = targets.withColumn("epochs", epochs)
    quotas = targets.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("wanted")
    )

    # Sort only the bucket that contains the partial-epoch cutoff, to avoid sorting an entire source.
    hashed = sizes.select("source", "size", _draw(config).alias("draw"))
    hashed = hashed.withColumn("stretch", shiftright("draw", 64 - _DRAW_BUCKET_BITS))
    cutoff_buckets = store(
        _find_cumulative_cutoff(hashed, quotas, ["source"], "stretch").drop("size"),
        "last-stretches",
    )
    cutoffs = _find_cumulative_cutoff(
        hashed, cutoff_buckets, ["source", "stretch"], "draw"
    )
    cutoff_hash = col("draw") - (2 * col("wanted") < col("size")).cast("long")
    cutoffs = cutoffs.select("source", cutoff_hash.alias("last_draw"))
    return store(join_null_safe(targets, cutoffs, ["source"], "left"), "mix")


def _find_cumulative_cutoff(
    hashed: DataFrame, quotas: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Find each group's `order_col` value where cumulative size reaches `wanted`, its `size` and the quota left."""
    totals = join_null_safe(hashed, broadcast_if_small(quotas), group_cols, "inner")
    totals = totals.groupBy(*group_cols, "wanted", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - col("size")
    totals = totals.withColumn("wanted", col("wanted") - preceding_size)
    return totals.filter((col("wanted") > 0) & (col("wanted") <= col("size")))


def _with_repeats(df: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    in_partial_epoch = (_draw(config) <= col("last_draw")).eqNullSafe(True)
    planned = join_null_safe(df, broadcast_if_small(plan), ["source"], "inner")
    return planned.withColumn("repeats", col("epochs") + in_partial_epoch.cast("int"))
