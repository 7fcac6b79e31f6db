"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest
from oracle import compare, duckdb_views

from touchline import jobs
from touchline.plans.market_reference_sql import MARKET_REFERENCE_SQL
from touchline.plans.reference_sql import REFERENCE_SQL
from touchline.schemas import ALL_SOURCES, FINANCE_SOURCES

SQL = REFERENCE_SQL | MARKET_REFERENCE_SQL
# Jobs whose function name differs from the table they report on.
JOB_FOR = {"load_sources": "load_sources_report", "register_raw_views": "register_raw_views_report"}
NAMES = sorted(name for name in SQL if hasattr(jobs, JOB_FOR.get(name, name)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    source_dir = f"{data_root}/{request.param}"
    return source_dir, duckdb_views(source_dir, ALL_SOURCES + FINANCE_SOURCES)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, tables, name):
    source_dir, con = tables
    job = getattr(jobs, JOB_FOR.get(name, name))
    ok, message = compare(job(spark, source_dir), con, SQL[name])
    assert ok, message
