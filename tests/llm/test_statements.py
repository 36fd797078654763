"""Compare corpus queries that have a SQL equivalent with their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.llm.corpora import sort_rows, listed
from tillhouse.llm import queries
from tillhouse.statements import build_statement


@pytest.mark.parametrize(
    "name",
    ["exact_dedup", "url_verdicts", "substring_dedup", "benchmark_decontamination"],
)
def test_corpus_query_matches_reference_sql(spark, larger_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{larger_dir}/{table}.parquet").create_view(table)
        reference = connection.sql(build_statement(name))
        columns = reference.columns
        expected = reference.fetchall()
    result_df = getattr(queries, name)(spark, larger_dir)
    assert result_df.columns[: len(columns)] == columns
    assert listed(result_df, *columns) == sort_rows(expected)
