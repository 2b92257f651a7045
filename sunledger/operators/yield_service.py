"""Builds requests for an external yield estimation service and compares its responses with measured yields."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    try_parse_json,
    try_subtract,
    try_variant_get,
    when,
)

from sunledger.functions import solar
from sunledger.functions.numeric import finite_or_null
from sunledger.functions.text import plain_decimal
from sunledger.operators.rows import (
    join_skewed_to_aggregate,
    alias_columns,
    with_column_no_pushdown,
)
from sunledger.schemas import BIGINT, INT, MEASURE, Table

SERVICE_URL = "https://yield.example/api/"


@dataclass(frozen=True)
class Region:
    """The bounding box of a radiation dataset. All bounds are exclusive."""

    source: str
    longitude: tuple[float, float]
    latitude: tuple[float, float]


# The service's radiation datasets by region, in order of preference. The default list falls back to the worldwide
# dataset for Africa, the Americas and nearly all of Europe; the corrected list covers parts of those areas.
DEFAULT_REGIONS = (
    Region("pvgis-sarah2", longitude=(17, 51), latitude=(68.6, math.inf)),
    Region("pvgis-sarah", longitude=(65, 120), latitude=(-35, math.inf)),
)
CORRECTED_REGIONS = (
    Region("pvgis-sarah2", longitude=(17, 51), latitude=(-17.6, 51)),
    Region("pvgis-sarah", longitude=(65, 120), latitude=(-35, math.inf)),
    Region("pvgis-nsrdb", longitude=(-140, -35), latitude=(-20, 60)),
)
WORLDWIDE_SOURCE = "pvgis-era5"

# The service's endpoints for systems with and without an inverter.
GRID_ENDPOINT = "PVcalc"
OFF_GRID_ENDPOINT = "SHScalc"

# JSON paths to the monthly array and the yield field in each endpoint's response. Yields are in kWh per month with
# an inverter and Wh per day without one. The service assumes a non-leap year.
_MONTHLY_JSON_PATHS = {
    GRID_ENDPOINT: ("$.outputs.monthly.fixed", "$.E_m"),
    OFF_GRID_ENDPOINT: ("$.outputs.monthly", "$.E_d"),
}
_YIELD_LIMIT = 10**11
_DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

EXPECTED_YIELDS = Table(
    "expected_yields",
    {"sid": BIGINT, "gen_month": INT, "expected_kwh": MEASURE, "answer_id": BIGINT},
    key=("sid", "gen_month"),
)


def radiation_source(
    regions: Sequence[Region] = DEFAULT_REGIONS, fallback_source: str = WORLDWIDE_SOURCE
) -> Column:
    """Return the dataset of the first region containing a system, or the fallback. Null without finite coordinates."""

    def in_bounds(name: str, bounds: tuple[float, float]) -> Column:
        return (col(name) > bounds[0]) & (col(name) < bounds[1])

    matches = [
        when(
            in_bounds("longitude", r.longitude) & in_bounds("latitude", r.latitude),
            r.source,
        )
        for r in regions
    ]
    has_coordinates = (
        finite_or_null("longitude").isNotNull() & finite_or_null("latitude").isNotNull()
    )
    return when(has_coordinates, coalesce(*matches, lit(fallback_source)))


def build_yield_requests(
    systems: DataFrame,
    service_url: str = SERVICE_URL,
    regions: Sequence[Region] = DEFAULT_REGIONS,
) -> DataFrame:
    """Build one request per system. The `url` is null if the system has no coordinates or no size."""
    request_cols = {
        "endpoint": when(
            finite_or_null("inverter_size_w") != 0, GRID_ENDPOINT
        ).otherwise(OFF_GRID_ENDPOINT),
        "radiation_source": radiation_source(regions),
        "aspect": solar.aspect(),
    }
    # Parameters with a null value are omitted from the query string.
    query_params = {
        "lat": plain_decimal(finite_or_null("latitude")),
        "lon": plain_decimal(finite_or_null("longitude")),
        "peakpower": plain_decimal(finite_or_null("size_w")),
        "raddatabase": col("radiation_source"),
        "angle": plain_decimal(finite_or_null("tilt_deg")),
        "aspect": col("aspect").cast("string"),
        "outputformat": lit("json"),
    }
    query = concat_ws(
        "&", *[concat(lit(f"{name}="), value) for name, value in query_params.items()]
    )
    url = concat(lit(service_url.rstrip("/") + "/"), "endpoint", lit("?"), query)
    has_required_params = (
        col("radiation_source").isNotNull() & finite_or_null("size_w").isNotNull()
    )
    return systems.withColumns(request_cols).select(
        "sid", *request_cols, when(has_required_params, url).alias("url")
    )


def _try_parse_json(body: Column) -> Column:
    """Parse JSON as a variant, or null if invalid. Wrapping it in an array stops Spark from ignoring trailing text."""
    wrapped = try_parse_json(concat(lit("["), body, lit(', "end"]'))).try_cast(
        "array<variant>"
    )
    is_single_value = (size(wrapped) == 2) & (get(wrapped, 1).cast("string") == "end")
    return when(is_single_value, get(wrapped, 0))


def _parse_month_entries(document: Column, endpoint: str) -> Column:
    """Parse the monthly array into structs of `month` and `kwh`, with null for invalid fields."""
    array_path, yield_path = _MONTHLY_JSON_PATHS[endpoint]

    def parse_entry(entry: Column) -> Column:
        month, value = (
            try_variant_get(entry, path, "variant") for path in ("$.month", yield_path)
        )
        month = when(
            schema_of_variant(month) == "BIGINT", month.try_cast("tinyint")
        ).cast("int")
        decimal_value = value.try_cast("decimal(30,18)")
        is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        kwh = when(
            is_number
            & (value.try_cast("double") >= 0)
            & (decimal_value < _YIELD_LIMIT),
            decimal_value,
        )
        if endpoint == OFF_GRID_ENDPOINT:
            kwh *= (get(lit(_DAYS_IN_MONTH), month - 1) / 1000).cast("decimal(3,3)")
        return struct(month.alias("month"), kwh.cast(MEASURE).alias("kwh"))

    return transform(
        try_variant_get(document, array_path, "array<variant>"), parse_entry
    )


def parse_estimates(responses: DataFrame) -> DataFrame:
    """Return `answer_count`, `usable_count` and the latest usable `answer_id` and its twelve `expected_kwh` per `url`.

    A response is usable if it is valid JSON that lists each month exactly once with a non-negative numeric yield.
    """
    endpoint = substring_index(substring_index("url", "?", 1), "/", -1)
    endpoint_entries = [
        when(endpoint == name, _parse_month_entries(col("document"), name))
        for name in _MONTHLY_JSON_PATHS
    ]
    parsed_df = with_column_no_pushdown(
        responses, "document", _try_parse_json(col("body"))
    )
    parsed_df = with_column_no_pushdown(
        parsed_df, "entries", sort_array(coalesce(*endpoint_entries))
    )
    is_usable = (col("entries.month") == lit(list(range(1, 13)))) & forall(
        "entries.kwh", isnotnull
    )
    latest = F.max(
        when(
            is_usable,
            struct("fetched_at", "answer_id", col("entries.kwh").alias("expected_kwh")),
        )
    )
    return parsed_df.groupBy("url").agg(
        count("*").alias("answer_count"),
        count_if(is_usable).alias("usable_count"),
        *[latest[name].alias(name) for name in ("answer_id", "expected_kwh")],
    )


def answered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each system's `sid` and `url` to the `parse_estimates` result for that URL and add a `status`.

    The status is `no_request` (no URL), `unasked` (no response), `unusable` (no usable response) or `loaded`.
    """
    status = (
        when(col("url").isNull(), "no_request")
        .when(col("answer_count") == 0, "unasked")
        .when(col("usable_count") == 0, "unusable")
        .otherwise("loaded")
    )
    joined_df = join_skewed_to_aggregate(
        requests.select("sid", "url"), parse_estimates(responses), "url", "left"
    )
    return joined_df.fillna(0, ["answer_count", "usable_count"]).withColumn(
        "status", status
    )


def expected_yields(estimates_df: DataFrame) -> DataFrame:
    """Explode the `loaded` rows of `answered_requests` into one `EXPECTED_YIELDS` row per system and month."""
    monthly_df = estimates_df.select(
        "sid",
        posexplode("expected_kwh").alias("gen_month", "expected_kwh"),
        "answer_id",
    )
    return monthly_df.withColumn("gen_month", col("gen_month") + 1)


def compare_with_estimates(
    monthly_df: DataFrame, estimates_df: DataFrame, shortfall_ratio: float = 0.8
) -> DataFrame:
    """Compare live monthly measurements with the expected yield for the systems in an `answered_requests` result.

    The `status` is `shortfall` below `shortfall_ratio` times the estimate, otherwise `as_expected`, or
    `no_estimate` if the service returned none or no request could be built.
    """
    measured = col("measured_kwh")
    expected = col("expected_kwh")
    status = when(expected.isNull(), "no_estimate").when(
        measured < shortfall_ratio * expected, "shortfall"
    )
    comparison_cols = {
        "performance_ratio": try_divide(measured, expected),
        "shortfall_kwh": when(
            expected.isNotNull(), greatest(expected - measured, lit(0.0))
        ),
        "status": status.otherwise("as_expected"),
    }
    return (
        monthly_df.filter(col("generated_kwh").isNotNull())
        .join(estimates_df.select("sid", "expected_kwh"), "sid")
        .withColumn("measured_kwh", col("generated_kwh").cast("double"))
        .withColumn(
            "expected_kwh",
            get(expected, try_subtract("gen_month", lit(1))).cast("double"),
        )
        .select(
            "sid",
            "gen_year",
            "gen_month",
            measured,
            expected,
            *alias_columns(comparison_cols),
        )
    )
