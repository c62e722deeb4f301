"""Each job against its DuckDB reference query, over whole test tables.

The reference queries restate the jobs independently (range joins instead of
buckets, gaps-and-islands instead of chunked sessions), so agreement on the
plain and the odd tables checks both the semantics and the scale-out plans.
"""

import os

import pytest

from eventide.plans import orders, orders_sql, retail, retail_sql, stocks, stocks_sql, text, text_sql, trading, trading_sql
from tests.compare import diff, duckdb_views

PAIRS = []
for job_module, sql_module in [(stocks, stocks_sql), (retail, retail_sql), (text, text_sql), (orders, orders_sql), (trading, trading_sql)]:
    for const in sorted(dir(sql_module)):
        if const.isupper() and isinstance(getattr(sql_module, const), str) and hasattr(job_module, const.lower()):
            PAIRS.append((const.lower(), getattr(job_module, const.lower()), getattr(sql_module, const)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_views(folder)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, tables, name, job, sql):
    folder, con = tables
    result = diff(job(spark, folder), con, sql)
    assert result["columns_spark"] == result["columns_sql"]
    assert not result["only_spark"] and not result["only_sql"], result
    assert result["n_spark"] == result["n_sql"]
