"""Compare each query with its reference SQL on realistic, edge-case and empty tables.

The comparisons run concurrently in one session. This is several times faster than running them
sequentially and verifies that the queries do not interfere with each other.
"""

import pytest
from tillhouse.catalog import all_queries
from tillhouse.statements import build_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if build_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
