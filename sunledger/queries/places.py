"""Geospatial jobs: nearest neighbours, site clusters and expected yield by location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.numeric import exact_array_sum
from sunledger.operators import areas, neighbours, sites, yield_service
from sunledger.queries.common import open_output_store, read_live
from sunledger.runtime import materialize
from sunledger.schemas import (
    DAILY,
    EFFICIENCY,
    GENERATED,
    MONTHLY,
    SYSTEMS,
    YIELD_ANSWERS,
)
from sunledger.sources.store import read_table


def assign_radiation_source(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[yield_service.Region] = yield_service.DEFAULT_REGIONS,
) -> DataFrame:
    """Assign a radiation dataset to each system under both the given and the corrected regions."""
    return read_table(spark, data_dir, SYSTEMS).select(
        "sid",
        yield_service.radiation_source(regions).alias("radiation_source"),
        yield_service.radiation_source(yield_service.CORRECTED_REGIONS).alias(
            "corrected_source"
        ),
    )


def plan_yield_requests(
    spark: SparkSession, data_dir: str, service_url: str = yield_service.SERVICE_URL
) -> DataFrame:
    """Build the yield service request URL for each system's expected generation."""
    return yield_service.build_yield_requests(
        read_table(spark, data_dir, SYSTEMS), service_url
    )


def _load_answered_requests(
    spark: SparkSession, data_dir: str, service_url: str
) -> DataFrame:
    requests = plan_yield_requests(spark, data_dir, service_url)
    return yield_service.answered_requests(
        requests, read_table(spark, data_dir, YIELD_ANSWERS)
    )


def ingest_yield_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service_url: str = yield_service.SERVICE_URL,
) -> DataFrame:
    """Write each system's expected monthly kWh from the service responses and return the status of each request."""
    responses = materialize(
        _load_answered_requests(spark, data_dir, service_url), "answered-requests"
    )
    open_output_store(spark, output).replace(
        yield_service.EXPECTED_YIELDS, yield_service.expected_yields(responses)
    )
    yearly_kwh = exact_array_sum("expected_kwh").cast("double").alias("yearly_kwh")
    return responses.select(
        "sid", "url", "status", "answer_count", "usable_count", "answer_id", yearly_kwh
    )


def compare_yield_estimates(
    spark: SparkSession, data_dir: str, service_url: str = yield_service.SERVICE_URL
) -> DataFrame:
    """Compare measured monthly generation with the estimate in the latest valid yield service response."""
    monthly_df = read_live(spark, data_dir, MONTHLY, GENERATED)
    return yield_service.compare_with_estimates(
        monthly_df, _load_answered_requests(spark, data_dir, service_url)
    )


def nearest_systems(
    spark: SparkSession,
    data_dir: str,
    count: int = neighbours.NUM_NEIGHBOURS,
    max_distance_m: int = neighbours.MAX_DISTANCE_M,
) -> DataFrame:
    """Find each system's nearest neighbours, which have similar weather conditions."""
    return neighbours.nearest(
        read_table(spark, data_dir, SYSTEMS), count, max_distance_m
    )


def peer_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each system's yield with that of its nearest neighbours on the same days, aggregated by month."""
    daily_df = read_live(spark, data_dir, DAILY, EFFICIENCY)
    return neighbours.compute_peer_underperformance(
        daily_df, read_table(spark, data_dir, SYSTEMS)
    )


def site_clusters(
    spark: SparkSession, data_dir: str, link_distance_m: int = sites.LINK_DISTANCE_M
) -> DataFrame:
    """Cluster nearby systems into connected components and sum each cluster's capacity."""
    return sites.cluster_sites(read_table(spark, data_dir, SYSTEMS), link_distance_m)


def misplaced_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer country boundaries from system density and flag systems outside their own country or inside another."""
    return areas.check_system_locations(read_table(spark, data_dir, SYSTEMS))
