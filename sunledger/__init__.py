"""Spark jobs that turn fetched solar-monitoring pages into typed tables, reports and models."""

from sunledger.sources.store import Store, read_table

__all__ = ["Store", "read_table"]
