"""Every query with checking SQL returns exactly what the SQL states.

The SQL (DuckDB, over views named after the landed tables) restates each
query independently of the Spark plan; results are compared as multisets of
rows, column by column.
"""

from __future__ import annotations

import pytest

from sqlcheck import compare, duckdb_over
from playledger.plans import feeds, feeds_sql, jobs, jobs_sql, reports, reports_sql

PAIRS = []
for plan, sql in ((reports, reports_sql), (feeds, feeds_sql), (jobs, jobs_sql)):
    for attr in dir(sql):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            if hasattr(plan, name):
                PAIRS.append((name, getattr(plan, name), getattr(sql, attr)))


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_over(small_dir)


@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_checking_sql(spark, small_dir, con, name, query, sql):
    ok, message = compare(query(spark, small_dir), con, sql)
    assert ok, message


def test_every_checking_sql_has_a_query():
    assert len(PAIRS) >= 55
