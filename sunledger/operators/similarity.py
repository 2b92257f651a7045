"""Fuzzy-join texts by edit distance, using an inverted index of their rarest q-grams.

One edit changes at most q of a text's q-grams. So, under a global q-gram ordering, two texts within k edits share
a q-gram among the first kq + 1 of each, at most k positions apart (Xiao, Wang and Lin, "Ed-Join", 2008).
Ordering by ascending frequency keeps common suffixes such as " roof" out of the join. Two texts that are both too
short for this prefix filter are joined on their variants with up to k deletions. Neither method loses matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    flatten,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    sequence,
    sha1,
    transform,
    unhex,
    when,
)

from sunledger.functions.text import fold
from sunledger.operators.ordered import with_row_number
from sunledger.operators.rows import (
    join_skewed_to_aggregate,
    top_n_per_group,
    union_all,
)
from sunledger.runtime import materialize

GRAM_LENGTH = 4

# Pads both ends of a text so that every character is in the same number of q-grams. May also occur in the input.
_PADDING = "\N{START OF TEXT}"


def fuzzy_join_texts(
    left: DataFrame, right: DataFrame, max_distance: int, gram_length: int = GRAM_LENGTH
) -> DataFrame:
    """Return distinct (`left_text`, `right_text`) pairs whose edit `distance` is at most `max_distance`.

    Both inputs need a `text` column. An edit inserts, deletes or replaces one code point. Texts can be any length,
    including empty; nulls never match. `gram_length` only affects the number of candidate pairs compared.
    """
    pairs = candidates(left, right, max_distance, gram_length)
    distance = levenshtein("left_text", "right_text", max_distance)
    return pairs.filter(distance >= 0).distinct().withColumn("distance", distance)


def candidates(
    left: DataFrame, right: DataFrame, max_distance: int, gram_length: int = GRAM_LENGTH
) -> DataFrame:
    """Generate candidate pairs for `fuzzy_join_texts`, with one row per shared signature."""
    if max_distance < 0 or gram_length < 1:
        raise ValueError(
            "the distance must not be negative, and a gram needs a character"
        )
    inputs = {"left": left, "right": right}
    tagged = union_all(
        df.select("text", lit(True).alias(side)) for side, df in inputs.items()
    )
    texts = (
        tagged.dropna(subset="text")
        .groupBy("text")
        .agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )
    texts = materialize(texts.withColumn("text_id", unhex(sha1("text"))), "texts")
    index = materialize(
        _build_signatures(texts, max_distance, gram_length), "signatures"
    )

    def get_index_entries(side: str, length: Column) -> DataFrame:
        side_columns = [col(name).alias(f"{side}_{name}") for name in ("text", "place")]
        return index.filter(col(side)).select(
            "signature", length.alias("length"), *side_columns
        )

    length = F.length("text")
    probes = get_index_entries(
        "left", explode(sequence(length - max_distance, length + max_distance))
    )
    joined = probes.join(get_index_entries("right", length), ["signature", "length"])
    is_aligned = F.abs(col("left_place") - col("right_place")) <= max_distance
    return joined.filter(is_aligned).select("left_text", "right_text")


def _build_signatures(
    texts: DataFrame, max_distance: int, gram_length: int
) -> DataFrame:
    """Return one row per text and index `signature`, with the signature's offset in `place`."""
    padding = lit(_PADDING * (gram_length - 1))
    max_changed_grams = max_distance * gram_length
    all_grams = regexp_extract_all(
        concat(padding, "text", padding), lit(f"(?s)(?=(.{{{gram_length}}}))."), 1
    )
    grams = texts.select("text_id", posexplode(all_grams).alias("place", "signature"))
    grams_with_counts = join_skewed_to_aggregate(
        grams, grams.groupBy("signature").count(), "signature"
    )
    rarest_grams = top_n_per_group(
        grams_with_counts,
        ["text_id"],
        ["count", "signature", "place"],
        max_changed_grams + 1,
    )

    short_texts = texts.filter(F.length("text") + gram_length - 1 <= max_changed_grams)
    variants = short_texts.select(
        "*", explode(_deletion_variants(col("text"), max_distance)).alias("signature")
    )
    prefixes = texts.join(
        rarest_grams.select("text_id", "signature", "place"), "text_id"
    )
    return prefixes.unionByName(variants.withColumn("place", lit(0))).drop("text_id")


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return the distinct strings produced by deleting up to `max_deletions` characters."""

    def delete_at_most_one_char(variant: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(variant) + 1),
            lambda pos: overlay(variant, lit(""), pos, 1),
        )

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_at_most_one_char)))
    return variants


def suggest_names(
    requests: DataFrame, systems: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest all stored names within `max_distance` edits of each requested `system_name` with no exact match.

    Names are trimmed and lowercased for comparison. `position` ranks the suggestions from 1, closest first; a
    name with no suggestions gets one row at position 0. `sid` is set only if exactly one system has the name.
    """
    name = col("system_name")
    stored = systems.filter(name.isNotNull()).groupBy(name.alias("suggested_name"))
    stored = stored.agg(
        count("*").alias("system_count"),
        when(count("*") == 1, F.min("sid")).alias("sid"),
    )
    requested = (
        requests.filter(name.isNotNull())
        .groupBy(name.alias("asked_name"))
        .agg(count("*").alias("request_count"))
    )
    requested = requested.join(
        stored, col("asked_name") == col("suggested_name"), "left_anti"
    )
    requested = materialize(
        requested.withColumn("text", fold("asked_name")), "asked-names"
    )
    stored = stored.withColumn("text", fold("suggested_name"))

    matches = (
        fuzzy_join_texts(requested, stored, max_distance)
        .join(
            requested.select("asked_name", col("text").alias("left_text")), "left_text"
        )
        .join(stored.withColumnRenamed("text", "right_text"), "right_text")
        .drop("left_text", "right_text")
    )
    ranked = with_row_number(
        materialize(matches, "suggestions"),
        ["asked_name"],
        ["distance", "suggested_name"],
    )
    result = requested.join(ranked, "asked_name", "left").fillna(
        0, ["position", "system_count"]
    )
    position = col("position").cast("int")
    return result.select(
        "asked_name",
        position,
        "request_count",
        "suggested_name",
        "distance",
        "system_count",
        "sid",
    )
