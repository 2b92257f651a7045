"""Near-duplicate grouping with MinHash LSH, sequential Bayesian pruning and exact verification.

Documents that share a band are candidates, but candidate pairs are never materialized as rows: a group
of a million duplicates would produce too many. Instead:

1. Documents with identical shingle sets are linked by digest and reduced to one representative.
2. Each document gets a pseudorandom priority, and the highest-priority one in a bucket is its leader.
   Candidates are partitioned into bounded-size blocks by their top leader. A task compares the candidates
   within a block, skipping pairs already connected, and labels each with the highest-priority document in
   its component. A block's top leaders are replicated into it, so all blocks of a large group converge
   on one label.
3. If a bucket still has several labels, its documents probe the blocks that hold higher-priority labels.
   Every candidate pair therefore ends up either compared or connected.
4. Pages generated from one template share many buckets without being near duplicates, and would all be
   compared with each other. Two documents from such oversized buckets trigger a probe only if they also
   share one of their rarest shingles (prefix filtering), which near duplicates always do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sunledger.llm.batches import (
    rebatch_by_text_size,
    flatten_text_bytes,
    positions_within_runs,
)
from sunledger.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    unpack_rows,
    text_or_empty,
    pack_row,
)
from sunledger.llm.minhash import (
    SimilarityConfig,
    iter_shingle_sets,
    compute_sketches,
    prune_candidates,
)
from sunledger.llm.scratch import store
from sunledger.operators.graph import connected_components, with_component
from sunledger.operators.rows import (
    any_of,
    first_per_key,
    join_skewed_to_aggregate,
    find_oversized_groups,
)
from sunledger.runtime import broadcast_if_small

_BATCH_BYTES = 1 << 20
_SKETCHES = "doc_id long, text_hash long, n_shingles long, digest binary, signature binary, bands array<long>"
_LABELS = "doc_id long, label long, is_resident boolean"
_BLOCK = ["home", "slice"]
_SEAT = ["doc_id", "places", "own", "standing"]
_MEETING = ["bucket", "insists"]

# A document with more shingles than this counts as several toward the block size.
_SHINGLES_PER_PLACE = 1000

_LEADERS_PER_BLOCK = 16

# A bucket with more labels than this is oversized. Like the block size, this does not affect the result.
_MAX_LABELS_PER_BUCKET = 32

# Number of slots in the shingle frequency table that is broadcast to every task.
_COUNT_SLOTS = 1 << 21


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Group near duplicates and return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Texts are compared as sets of word shingles, with ASCII letters lowercased. `component_id` is the lowest
    id in the connected component, and that document is the one kept. `block_size` only affects how the
    work is partitioned.

    Null texts and texts with no words match nothing, and long texts are not truncated. Rows are deduplicated
    by id; if their texts differ, the one with the lowest hash is used. Rows with a null id are dropped.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        *document_key(), text_or_empty().alias("text")
    )
    texts = texts.withColumn("doc_id", col("doc_id").cast("long"))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY}
                | compute_sketches(batch["text"], similarity)
            )

    sketches = store(
        first_per_key(
            texts.mapInArrow(sketch_batches, _SKETCHES), ["doc_id"], "text_hash"
        ),
        "sketches",
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    duplicates = store(
        _with_leader(non_empty, "digest")
        .filter("doc_id != leader")
        .select("doc_id", "leader"),
        "copies",
    )
    representatives = non_empty.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    members = store(
        _with_leader(representatives.withColumn("bucket", explode("bands")), "bucket"),
        "buckets",
    )
    candidates = store(
        _build_candidates(members, sketches, texts, block_size), "candidates"
    )
    labels = store(_label_within_blocks(candidates, similarity), "labels")

    edges = duplicates.union(labels.select("doc_id", "label"))
    residents = candidates.join(
        labels.filter("is_resident").select("doc_id", "label"), "doc_id"
    )
    probes = store(
        _plan_cross_block_probes(_cross_block_buckets(members, residents, similarity)),
        "visits",
    )
    if not probes.isEmpty():
        edges = edges.union(
            _label_across_blocks(residents, probes, similarity, block_size).select(
                "doc_id", "label"
            )
        )
    grouped = with_component(sketches, "doc_id", connected_components(edges))
    is_kept = (col("doc_id") == col("component")).alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", col("component").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Return one row, with all input columns, for each document that `group_near_duplicates` keeps.

    As long as the ids to drop are few enough to broadcast, only rows with duplicate ids are shuffled.
    """
    dropped_ids = (
        group_near_duplicates(docs, similarity, block_size)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = docs.filter(col("doc_id").isNotNull()).select(*document_key(), pack_row())
    duplicate_ids = find_oversized_groups(rows, ["doc_id"], max_rows=1).withColumn(
        "is_dropped", lit(False)
    )
    flagged_ids = store(
        dropped_ids.withColumn("is_dropped", lit(True)).union(duplicate_ids),
        "dropped-and-shared",
    )
    flagged_ids = broadcast_if_small(flagged_ids)
    duplicates = rows.join(flagged_ids.filter("NOT is_dropped"), "doc_id", "left_semi")
    deduplicated = first_per_key(
        duplicates.join(flagged_ids.filter("is_dropped"), "doc_id", "left_anti"),
        ["doc_id"],
        "text_hash",
    )
    return unpack_rows(
        rows.join(flagged_ids, "doc_id", "left_anti").union(deduplicated)
    )


def _leader_priority(doc_id: Column | str) -> Column:
    """Return a pseudorandom priority, so the top document of any set most likely belongs to its largest group."""
    return xxhash64(doc_id)


def _with_leader(df: DataFrame, key: str) -> DataFrame:
    """Return the documents with a non-unique key, adding each key's highest-priority document as `leader`."""
    leaders = df.groupBy(key).agg(
        max_by("doc_id", _leader_priority("doc_id")).alias("leader"),
        count("*").alias("n"),
    )
    return join_skewed_to_aggregate(
        df.select(key, "doc_id"), leaders.filter("n > 1").drop("n"), key
    )


def _build_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Return the documents that share a bucket, each with its block, `leaders`, sketch and text."""
    top_leader = max_by("leader", _leader_priority("leader")).alias("home")
    candidates = (
        members.groupBy("doc_id")
        .agg(top_leader, collect_set("leader").alias("leaders"))
        .join(sketches, "doc_id")
    )
    candidates = candidates.withColumn(
        "places", ceil(col("n_shingles") / _SHINGLES_PER_PLACE)
    )
    candidate_texts = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    candidate_texts = first_per_key(candidate_texts, ["doc_id"], "text_hash").select(
        "doc_id", col("text").cast("binary")
    )
    blocks = _split_groups_by_hash(candidates, ["home"], "slice", block_size)
    return blocks.select(
        "doc_id", *_BLOCK, "places", "leaders", "signature", "bands"
    ).join(candidate_texts, "doc_id")


def _split_groups_by_hash(
    df: DataFrame, group_cols: list[str], part: str, block_size: int
) -> DataFrame:
    """Hash-partition each group into parts of about `block_size` or less, weighting documents by `places`."""
    part_counts = (
        df.groupBy(*group_cols)
        .agg(ceil(F.sum("places") / block_size).alias("n_parts"))
        .filter("n_parts > 1")
    )
    part_id = pmod(xxhash64(lit(part), "doc_id"), coalesce("n_parts", lit(1)))
    return (
        join_skewed_to_aggregate(df, part_counts, group_cols, "left")
        .withColumn(part, part_id)
        .drop("n_parts")
    )


def _label_within_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Label each document in its own block (`is_resident`) and in any block it is replicated to as a leader."""
    leaders = array_distinct(flatten(collect_list("leaders")))
    ranked = sort_array(
        transform(leaders, lambda x: struct(_leader_priority(x), x.alias("doc_id"))),
        asc=False,
    )
    external_leaders = array_except(
        F.slice(ranked["doc_id"], 1, _LEADERS_PER_BLOCK), collect_list("doc_id")
    )
    external_leaders = candidates.groupBy(*_BLOCK).agg(
        explode(external_leaders).alias("doc_id")
    )
    block_docs = candidates.withColumn("is_resident", lit(True)).unionByName(
        external_leaders.join(candidates.drop(*_BLOCK), "doc_id").withColumn(
            "is_resident", lit(False)
        )
    )
    return _label_tiles(
        block_docs.withColumn("label", col("doc_id")),
        _BLOCK,
        similarity,
        among_residents=True,
    )


def _cross_block_buckets(
    members: DataFrame, residents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the buckets to compare across blocks. A pair must be compared if either side has `insists` set."""
    docs = residents.withColumns(
        {"own": struct(*_BLOCK), "standing": _leader_priority("label")}
    )
    labels = members.join(docs, "doc_id").select("bucket", "label").distinct()
    oversized_members = members.join(
        find_oversized_groups(labels, ["bucket"], _MAX_LABELS_PER_BUCKET),
        "bucket",
        "left_semi",
    )
    prefix_filter_ids = store(
        oversized_members.select("doc_id", lit(False).alias("insists")).distinct(),
        "crowd",
    )
    docs = docs.join(broadcast_if_small(prefix_filter_ids), "doc_id", "left").fillna(
        {"insists": True}
    )
    buckets = members.join(docs, "doc_id").select(*_SEAT, "bucket", "insists")
    return (
        buckets
        if prefix_filter_ids.isEmpty()
        else buckets.union(
            _rare_shingle_buckets(docs.filter("NOT insists"), similarity)
        )
    )


def _rare_shingle_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket each document by its rarest shingles (prefix filtering).

    At similarity threshold t, the larger of two matching sets shares at least a fraction t of its shingles, and
    the smaller at least 2t / (1 + t). Under any global ordering, their first common shingle therefore falls in a
    prefix of both sets, and in an even shorter prefix of the smaller, which is flagged by `insists` (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    texts = docs.select(*_SEAT, col("text").cast("string"))
    percent = similarity.min_percent
    counts = docs.sparkSession.sparkContext.broadcast(
        _count_shingles_by_slot(texts.select("text"), similarity)
    )

    def emit_prefix_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            shingle_sets = list(
                iter_shingle_sets(batch["text"], similarity.shingle_words)
            )
            hashes = np.concatenate(shingle_sets)
            sizes = np.array(list(map(len, shingle_sets)))
            row = np.repeat(np.arange(len(shingle_sets)), sizes)
            hashes = hashes[
                np.lexsort((hashes, counts.value[hashes % _COUNT_SLOTS], row))
            ].view(np.int64)
            remaining = sizes[row] - positions_within_runs(row)
            exploded = (
                batch.select(_SEAT).take(row).append_column("bucket", pa.array(hashes))
            )
            in_short_prefix = pa.array(
                (100 + percent) * remaining >= 2 * percent * sizes[row]
            )
            yield exploded.append_column("insists", in_short_prefix).filter(
                100 * remaining >= percent * sizes[row]
            )

    schema = StructType(
        [
            *texts.select(*_SEAT).schema,
            *StructType.fromDDL("bucket long, insists boolean"),
        ]
    )
    return store(texts.mapInArrow(emit_prefix_shingles, schema), "rarest-shingles")


def _count_shingles_by_slot(
    texts: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Count shingles per hash slot. Collisions make the frequency order approximate but never lose a match."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(_COUNT_SLOTS, np.int64)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            np.add.at(
                local_counts,
                np.concatenate(
                    list(iter_shingle_sets(batch["text"], similarity.shingle_words))
                )
                % _COUNT_SLOTS,
                1,
            )
        yield pa.record_batch(
            {
                "slot": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    totals = (
        texts.mapInArrow(count_partition, "slot long, count long")
        .groupBy("slot")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_COUNT_SLOTS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep bucket members that need comparing with a higher-priority (`is_visitor`) or lower-priority (`is_host`) label.

    Most buckets lie within one block or have converged on one label. They are dropped here, regardless of size.
    """
    priority = col("standing")
    must_compare = col("insists")
    bucket_stats = members.groupBy("bucket").agg(
        F.min(priority).alias("lowest"),
        F.max(priority).alias("highest"),
        F.min(when(must_compare, priority)).alias("lowest_insisting"),
        F.max(when(must_compare, priority)).alias("highest_insisting"),
        any_of(F.min(f"own.{name}") < F.max(f"own.{name}") for name in _BLOCK).alias(
            "spans_blocks"
        ),
    )
    is_probe = priority < when(must_compare, col("highest")).otherwise(
        col("highest_insisting")
    )
    is_target = priority > when(must_compare, col("lowest")).otherwise(
        col("lowest_insisting")
    )
    unresolved = join_skewed_to_aggregate(
        members, bucket_stats.filter("spans_blocks AND lowest < highest"), "bucket"
    )
    flagged = unresolved.select(
        *members.columns, is_probe.alias("is_visitor"), is_target.alias("is_host")
    )
    return flagged.filter("is_visitor OR is_host")


def _plan_cross_block_probes(members: DataFrame) -> DataFrame:
    """Pair each document with the other blocks where it must be compared with a higher-priority label."""
    unresolved = store(_filter_unresolved_buckets(members), "unsettled")
    # Every target joins to probes with `insists` set. A target that has it set also joins to the other probes.
    probe_flag = explode(array_distinct(array(lit(True), ~col("insists"))))
    targets = unresolved.filter("is_host")
    targets = targets.select(
        "bucket", probe_flag.alias("insists"), col("own").alias("block"), "standing"
    )
    target_blocks = targets.groupBy(*_MEETING, "block").agg(
        F.max("standing").alias("host_standing")
    )
    probe_docs = unresolved.filter("is_visitor")
    probes = join_skewed_to_aggregate(probe_docs, target_blocks, _MEETING).filter(
        "standing < host_standing AND own != block"
    )
    return probes.select("doc_id", "places", "block.*").distinct()


def _label_across_blocks(
    residents: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return the labels after cross-block comparison. Each block's probes are split into block-sized batches."""
    tile_cols = [*_BLOCK, "party"]
    tile_probes = _split_groups_by_hash(probes, _BLOCK, "party", block_size).select(
        "doc_id", *tile_cols
    )
    targets = join_skewed_to_aggregate(
        residents.select("doc_id", *_BLOCK),
        tile_probes.select(*tile_cols).distinct(),
        _BLOCK,
    )
    tile_docs = tile_probes.withColumn("is_resident", lit(False)).unionByName(
        targets.withColumn("is_resident", lit(True))
    )
    return _label_tiles(
        tile_docs.join(residents.drop(*_BLOCK), "doc_id"),
        tile_cols,
        similarity,
        among_residents=False,
    )


def _label_tiles(
    docs: DataFrame,
    tile_cols: list[str],
    similarity: SimilarityConfig,
    among_residents: bool,
) -> DataFrame:
    bounds = similarity.pruning_bounds()
    priority = _leader_priority("label").alias("standing")
    tiles = docs.select(
        *tile_cols,
        "doc_id",
        "label",
        priority,
        "is_resident",
        "signature",
        "bands",
        "text",
    ).groupBy(*tile_cols)
    return tiles.applyInArrow(
        lambda table: _verify_tile(table, similarity, bounds, among_residents), _LABELS
    )


def _verify_tile(
    tile: pa.Table,
    similarity: SimilarityConfig,
    bounds: list[tuple[int, int]],
    among_residents: bool,
) -> pa.Table:
    """Compare documents that share a band and propagate the highest-priority label through the matches.

    Each document is compared only with those that have a higher-priority label. Unless `among_residents` is
    set, only probes are compared, and only with the block's own documents (`is_resident`).
    """
    tile = (
        tile.sort_by([("standing", "descending"), ("label", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    signatures = flatten_text_bytes(tile["signature"])[0].reshape(len(tile), -1)
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    is_resident = np.asarray(tile["is_resident"])
    labels = tile["label"].to_numpy()
    get_shingles = cache(lambda row: similarity.shingles(tile["text"][row].as_py()))

    # A row's root is the first row of its component, which has the highest-priority label.
    roots = np.arange(len(tile)) - positions_within_runs(labels)
    for row in np.flatnonzero(~is_resident | among_residents).tolist():
        candidates = np.flatnonzero(
            (is_resident[:row] | among_residents) & (roots[:row] != roots[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = candidates[
            prune_candidates(signatures[row], signatures[candidates], bounds)
        ]
        while len(candidates):
            candidate = int(candidates[0])
            candidates = candidates[1:]
            if similarity.holds(get_shingles(row), get_shingles(candidate)):
                new_root, old_root = sorted((roots[row], roots[candidate]))
                roots[roots == old_root] = new_root
                candidates = candidates[roots[candidates] != new_root]
    return pa.table(
        {
            "doc_id": tile["doc_id"],
            "label": labels[roots],
            "is_resident": tile["is_resident"],
        }
    )
