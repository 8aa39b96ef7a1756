"""Run every named query on sample, dirty and empty tables, comparing to equivalent SQL if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimspark.registry import load_equivalent_sql, discover_queries
from tests.builders import make_dirty_tables, write_data_dir
from tests.comparing import assert_matches_sql, collect_rows

QUERIES = discover_queries()

# These queries switch to a skew-handling code path when a provider has thousands of rows.
SKEW_HANDLING_QUERIES = (
    "claims_flat",
    "feed_claims_as_of_provider",
    "provider_cost_driver_claims",
    "provider_excess_readmissions",
    "report_reconciliation",
    "stream_flat_export",
)


@pytest.fixture(scope="module")
def checks(request, spark, scattered, sample_dir, tmp_path_factory):
    """Run the selected checks concurrently; on such small tables, one query leaves most cores idle."""

    def write_input_dir(tables: dict) -> str:
        return write_data_dir(tmp_path_factory.mktemp("in"), **tables)

    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (scattered, write_input_dir(make_dirty_tables(1))),
        "hot": (scattered, write_input_dir(make_dirty_tables(1, size=90))),
        "empty": (spark.newSession(), write_input_dir({})),
    }

    def check_query(name: str, dataset: str) -> None:
        session, data_dir = inputs[dataset]
        result = QUERIES[name](session, data_dir)
        if sql := load_equivalent_sql(QUERIES[name]):
            assert_matches_sql(result, sql, data_dir)
        else:
            assert bool(collect_rows(result)) == (dataset != "empty")

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_result(name, tables, checks):
    checks[name, tables].result()


@pytest.mark.parametrize("tables", ["hot"])
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_query_result_with_provider_skew(name, tables, checks):
    checks[name, tables].result()


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
