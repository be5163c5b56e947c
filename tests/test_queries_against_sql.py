"""Every query with a reference SQL implementation must match its results exactly."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from squarebook.queries.catalogue import all_queries, has_sql, build_sql
from squarebook.session import session_settings
from squarebook.sources.schemas import INPUT_TABLES
from tests.support.awkward import EdgeCaseGenerator
from tests.support.compare import assert_matches_sql, create_duckdb_connection
from tests.support.rows import LARGE_SCALE_SETTINGS, deliver

QUERIES = {name: query for name, query in all_queries().items() if has_sql(name)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield a comparison future per selected query on one dataset. They run concurrently, as each leaves cores idle."""
    data_dir, settings = tmp_path_factory.mktemp(request.param), {}
    if request.param == "sample":
        data_dir = data_root / "sf0.01"
    elif request.param == "awkward":
        deliver(data_dir, **EdgeCaseGenerator(seed=1).tables())
        settings = LARGE_SCALE_SETTINGS
    else:
        deliver(data_dir, **{table: [] for table in INPUT_TABLES})

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir)),
            create_duckdb_connection(data_dir),
            build_sql(name),
        )

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare_with_sql, name)
            for name in dict.fromkeys(selected_queries)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
