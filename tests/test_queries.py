"""Compare each query that has a SQL equivalent with the result of that SQL on DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from casechatter.queries.directory import discover_queries
from casechatter.queries.sql import list_sql_queries, load_query_sql
from tests.support.compare import assert_same_table, run_sql

QUERIES_WITHOUT_SPEC = sorted(set(discover_queries()) - set(list_sql_queries()))


@pytest.fixture(scope="module", params=["small_dataset", "awkward_dataset"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, dataset) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected query. They run concurrently because one small query leaves most cores idle."""

    def run_query(name: str):
        return discover_queries()[name](spark.newSession(), dataset).toArrow()

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in sorted(selected_queries)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(dataset, results, name):
    expected = run_sql(dataset, load_query_sql(name))
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        *QUERIES_WITHOUT_SPEC,
        "date_range_backfill",
        "hashtag_communities",
        "frequent_hashtag_sets",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dataset, name):
    assert discover_queries()[name](spark, empty_dataset).collect() == []
