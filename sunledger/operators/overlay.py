"""Upsert changed rows into a table by an integer key, shuffling little more than the keys.

Changed keys are encoded as a bitmap with 64 consecutive keys per word. For sequential keys, the bitmap stays small
enough to broadcast long after a key list would not. Sparse keys cost a word each; large bitmaps use a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    isnull,
    lit,
    shiftright,
)

from sunledger.operators.rows import first_per_key
from sunledger.runtime import broadcast_if_small, materialize


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, *order_by: Column | str
) -> DataFrame:
    """Upsert the first change per key, in `order_by` order, into `target`. A null key never replaces a row."""
    word_index = shiftright(key, 6)
    bit_mask = expr(f"shiftleft(1L, int(`{key}` & 63))")
    bitmap = changes.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits"), count("*").alias("_n_changes")
    )
    bitmap = materialize(bitmap, "changed-keys")
    if not bitmap.filter(
        isnull("_word") | (col("_n_changes") > bit_count("_bits"))
    ).isEmpty():
        changes = first_per_key(changes, [key], *order_by)
    # New rows have higher keys than existing ones, so their bitmap words can be pruned before the join.
    pruned_bitmap = bitmap.filter(
        col("_word") <= lit(target.agg(F.max(word_index)).first()[0])
    ).drop("_n_changes")
    is_replaced = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return target.join(
        broadcast_if_small(pruned_bitmap), is_replaced, "left_anti"
    ).unionByName(changes)
