"""Check that every job with a reference SQL query returns the same rows and types as DuckDB."""

import importlib.util

import pytest

from sunledger.cli import jobs
from tests.tables import assert_matches_sql, open_duckdb


def get_reference_queries():
    for name, job in jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(get_reference_queries()))
def test_job_matches_reference_sql(result, data_dir, sql):
    assert_matches_sql(result, open_duckdb(data_dir), sql)
