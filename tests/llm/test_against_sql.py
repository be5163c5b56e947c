import duckdb
import pytest

from squarebook.llm.queries import benchmark_overlap, repeated_passages, sql_for
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("query", [benchmark_overlap, repeated_passages])
def test_query_matches_reference_sql(spark, sample, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    assert_matches_sql(query(spark, sample), connection, sql_for(query))
