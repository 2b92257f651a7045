"""Validates scraped records and assigns a rejection reason to the invalid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from sunledger.functions.urls import DETAIL_KINDS
from sunledger.operators.normalize import is_full_form, with_period_start
from sunledger.operators.rows import (
    first_per_key,
    with_parent_flag,
    filter_by_parent,
    lacking_parent,
)
from sunledger.runtime import broadcast_if_small, checkpoint, is_broadcastable
from sunledger.schemas import BIGINT, PERIOD_SERIES, TEXT, Table

MISSING_SID = "missing_sid"
BAD_KIND = "bad_kind"
BAD_PERIOD = "bad_period"
SHORT_FORM = "short_form"
UNKNOWN_COUNTRY = "unknown_country"
UNKNOWN_SYSTEM = "unknown_system"
OTHER_COUNTRY = "other_country"
INCOMPLETE_LISTING = "incomplete_listing"

# Rejection reasons that no longer apply once the record's parent is stored.
MISSING_PARENT = (UNKNOWN_COUNTRY, UNKNOWN_SYSTEM)

REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "table_name": TEXT,
        "record_id": BIGINT,
        "sid": BIGINT,
        "reason": TEXT,
        "raw_label": TEXT,
        "raw_values": TEXT,
    },
    key=("table_name", "record_id"),
    removable=True,
)


def first_rejection_reason(rules: dict[str, Column]) -> Column:
    """Return the reason of the first rejection rule that matches, or null."""
    return coalesce(*[when(condition, reason) for reason, condition in rules.items()])


def _with_rejection_reason(records: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return records.withColumn(
        "reason", first_rejection_reason({MISSING_SID: col("sid").isNull(), **rules})
    )


def validate_daily_records(records: DataFrame) -> DataFrame:
    """Add `period_start` and a rejection `reason` to daily records. The reason is null if row-level checks pass."""
    return _with_rejection_reason(
        with_period_start(records, ["daily"]), {BAD_PERIOD: isnull("period_start")}
    )


def validate_period_records(records: DataFrame) -> DataFrame:
    """Add `period_start` and a rejection `reason` (null if valid) to weekly, monthly and yearly records."""
    grain = col("grain")
    rules = {
        BAD_KIND: grain.isNull() | ~grain.isin(*PERIOD_SERIES),
        BAD_PERIOD: isnull("period_start"),
    }
    return _with_rejection_reason(
        with_period_start(records, list(PERIOD_SERIES), grain), rules
    )


def validate_system_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a rejection `reason` (null if valid) to system records. Ladder records must reference a stored country."""
    kind = col("kind")
    rules = {
        BAD_KIND: kind.isNull() | ~kind.isin("ladder", *DETAIL_KINDS),
        SHORT_FORM: (kind == "info") & ~is_full_form(),
        UNKNOWN_COUNTRY: (kind == "ladder") & ~col("has_country"),
    }
    return _with_rejection_reason(
        with_parent_flag(records, "country_sid", countries, "has_country"), rules
    ).drop("has_country")


def require_system(
    screened: DataFrame, systems: DataFrame, unscreened: DataFrame | None = None
) -> DataFrame:
    """Set `reason` to `UNKNOWN_SYSTEM` for otherwise valid records whose `sid` is not in `systems`.

    The records are not shuffled if either the known or the unknown sids are few enough to broadcast. Finding the
    unknown sids takes an extra scan. Given the raw `unscreened` records, that scan reads one column and skips parsing.
    """
    if is_broadcastable(known_sids := systems.select("sid")):
        lookup_df = broadcast(known_sids.distinct())
        is_unknown = isnull("is_listed")
    else:
        record_sids = (
            (screened if unscreened is None else unscreened).select("sid").distinct()
        )
        lookup_df = broadcast_if_small(
            checkpoint(lacking_parent(record_sids, "sid", known_sids))
        )
        is_unknown = col("is_listed")
    joined_df = screened.join(
        lookup_df.withColumn("is_listed", lit(True)), "sid", "left"
    )
    return joined_df.withColumn(
        "reason", coalesce("reason", when(is_unknown, UNKNOWN_SYSTEM))
    ).drop("is_listed")


def get_accepted_ladder_records(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the ladder records that can create a system: those with a `sid` and a known country."""
    ladder_df = records.filter((col("kind") == "ladder") & col("sid").isNotNull())
    return filter_by_parent(ladder_df, "country_sid", countries)


def get_known_sids(
    records: DataFrame, systems: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the `sid` of every system that is already stored or is created by the system records."""
    return (
        systems.select("sid")
        .union(get_accepted_ladder_records(records, countries).select("sid"))
        .distinct()
    )


def get_accepted_records(screened: DataFrame, source: Table) -> DataFrame:
    """Return the records that passed validation, deduplicated by the source table's key."""
    return first_per_key(
        screened.filter(col("reason").isNull()).select(*source.columns),
        source.key,
        "crawl_id",
    )


def rejection(source: Table) -> Column:
    """Build a validated record's `REJECTED_RECORDS` struct, with its raw values as JSON, or null if it is accepted."""
    label_cols = [
        name for name in ("date_text", "period_text") if name in source.columns
    ]
    rejected_row = struct(
        lit(source.name).alias("table_name"),
        "record_id",
        "sid",
        "reason",
        coalesce(*label_cols, lit(None).cast(TEXT)).alias("raw_label"),
        to_json(struct(*source.columns)).alias("raw_values"),
    )
    return when(col("reason").isNotNull(), rejected_row).alias("rejection")


def unpack_rejections(df: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Flatten the `rejection` struct of rejected rows. Deduplicate, which needs a shuffle, only if `may_repeat`."""
    rejected_df = df.filter(col("reason").isNotNull()).select("rejection.*")
    return rejected_df.distinct() if may_repeat else rejected_df


def get_rejected_records(screened: DataFrame, source: Table) -> DataFrame:
    """Return the records that failed validation as deduplicated `REJECTED_RECORDS` rows."""
    return unpack_rejections(screened.select("reason", rejection(source)))
