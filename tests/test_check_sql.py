"""Every job with a DuckDB statement returns the same rows and columns as it."""

from __future__ import annotations

import pytest

from audience_engine.plans import audience, campaign, check_sql, check_sql_names, gates, monitoring
from audience_engine.plans import segments, streams
from conftest import OWN_TABLES
from frames import duckdb_rows, spark_rows

MODULES = [audience, gates, monitoring, segments, streams, campaign]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", check_sql_names())
def test_job_matches_duckdb(spark, sf_dir, name):
    df = job(name)(spark, sf_dir)
    cols, expected = duckdb_rows(check_sql(name), sf_dir, OWN_TABLES)
    assert list(df.columns) == cols
    assert spark_rows(df) == expected
