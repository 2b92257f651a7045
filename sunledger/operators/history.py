"""Change history across crawls, which an upsert would otherwise overwrite.

A frequently polled system has an unbounded number of records, so these operators use the sliced
windows from `ordered` to handle skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from sunledger.functions.solar import capacity_kw
from sunledger.operators import normalize
from sunledger.operators.as_of import as_of_join
from sunledger.operators.ordered import SLICE_ROWS, with_runs
from sunledger.operators.rows import union_all
from sunledger.runtime import partitioned_distinct, materialize
from sunledger.schemas import DAILY

TRACKED_SPECS = ("number_of_panels", "size_w", "inverter_size_w", "tilt_deg")
DESIGN_SPECS = (
    "number_of_panels",
    "size_w",
    "orientation",
    "inverter_size_w",
    "tilt_deg",
)

_MIN_CRAWL_ID = -(1 << 63)


def find_daily_revisions(
    records_df: DataFrame, daily_df: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return daily records whose generation differs from the previous value, using the live stored row as the baseline."""
    order_columns = ["crawl_id", "record_id"]
    typed_df = normalize.normalize_series(records_df, "daily", ["sid", *order_columns])
    observations_df = typed_df.select(
        *DAILY.key, *order_columns, "generated_kwh"
    ).distinct()
    # Stored rows have a null crawl_id, so they sort first.
    history_df = union_all(
        [daily_df.select(*DAILY.key, "generated_kwh"), observations_df]
    )
    return (
        with_runs(history_df, DAILY.key, order_columns, ["generated_kwh"], slice_rows)
        .filter("changed")
        .select(
            "record_id",
            *DAILY.key,
            "crawl_id",
            (col("run_no") - 1).cast("int").alias("revision_no"),
            col("previous.generated_kwh").alias("old_kwh"),
            col("generated_kwh").alias("new_kwh"),
        )
    )


def build_spec_history(
    records_df: DataFrame,
    fields: Sequence[str] = TRACKED_SPECS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history of system specifications. A version is valid until a crawl changes one of `fields`."""
    specs_df = normalize.normalize_specs(
        records_df.filter(col("sid").isNotNull()), ["sid", "crawl_id", "record_id"]
    )
    per_crawl_df = specs_df.groupBy("sid", "crawl_id").agg(
        *[max_by(name, "record_id").alias(name) for name in fields]
    )
    runs_df = with_runs(per_crawl_df, ["sid"], ["crawl_id"], fields, slice_rows)
    # A crawl that opens a version also closes the previous one, so emit a row for both.
    run_no = col("run_no").cast("int")
    versions = when(col("changed"), array(run_no, run_no - 1)).otherwise(array(run_no))
    is_in_version = col("version_no") == run_no
    return (
        runs_df.withColumn("version_no", explode(versions))
        .groupBy("sid", "version_no")
        .agg(
            F.min("crawl_id").alias("from_crawl_id"),
            F.max(when(~is_in_version, col("crawl_id"))).alias("to_crawl_id"),
            count_if(is_in_version).alias("crawl_count"),
            *[min_by(name, "crawl_id").alias(name) for name in fields],
        )
    )


def join_specs_as_of_crawl(
    daily_records_df: DataFrame,
    system_records_df: DataFrame,
    systems_df: DataFrame,
    fields: Sequence[str] = DESIGN_SPECS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Join each parseable daily record to its system's specification as of its crawl, and compute the yield.

    Uses the latest complete form at or before that crawl, falling back to the stored specification.
    `spec_source` is `scraped`, `stored` or `none`. All fields come from the same source.
    """
    required_fields = list(dict.fromkeys([*fields, "size_w"]))
    forms_df = normalize.normalize_specs(
        system_records_df, ["sid", "crawl_id", "record_id"]
    )
    scraped_df = forms_df.select(
        "sid", "crawl_id", "record_id", lit("scraped").alias("source"), *required_fields
    )
    baseline_crawl_id = lit(_MIN_CRAWL_ID).alias("crawl_id")
    stored_df = systems_df.select(
        "sid", baseline_crawl_id, lit("stored").alias("source"), *required_fields
    )
    specs_df = union_all([scraped_df, stored_df])
    with_sid_df = daily_records_df.filter(col("sid").isNotNull())
    typed_df = normalize.normalize_series(
        with_sid_df, "daily", ["record_id", "sid", "crawl_id"]
    )
    valid_df = typed_df.filter(isnotnull("gen_date")).select(
        "record_id", "sid", "crawl_id", "gen_date", "generated_kwh"
    )
    # Deduplicate while the rows are narrow. Doing it after the join would also prevent splitting a skewed crawl.
    deduplicated_df = materialize(
        partitioned_distinct(valid_df, with_sid_df.count()), "days"
    )
    return (
        as_of_join(
            deduplicated_df,
            specs_df,
            by=["sid"],
            on="crawl_id",
            ties=["record_id"],
            slice_rows=slice_rows,
        )
        .withColumns({name: col(f"version.{name}") for name in required_fields})
        .select(
            *deduplicated_df.columns,
            coalesce("version.source", lit("none")).alias("spec_source"),
            col("version.record_id").alias("spec_record_id"),
            *fields,
            try_divide(col("generated_kwh").cast("double"), capacity_kw()).alias(
                "kwh_per_kw"
            ),
        )
    )
