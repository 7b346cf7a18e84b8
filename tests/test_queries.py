"""Test each query against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetloom.dimension import sql as dimension
from fleetloom.plans import sql as plans
from fleetloom.registry import discover_queries
from fleetloom.sales import sql as sales
from fleetloom.stations import sql as stations
from fleetloom.streaming import sql as streaming
from fleetloom.vehicles import sql as vehicles
from tests.support import NON_DEFAULT_SPARK_CONF, assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans, stations, vehicles, dimension, sales, streaming)
    for name, query in QUERIES.items()
    if query.__module__.startswith(module.__package__) and hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, odd_data, other_odd_data, empty_data):
    """Run all selected cases concurrently, since a single case on tables this small would leave most cores idle."""
    non_default_session = spark.newSession()
    for name, value in NON_DEFAULT_SPARK_CONF.items():
        non_default_session.conf.set(name, value)
    scenarios = {
        "realistic": (spark, sample_data),
        "odd": (spark, odd_data),
        "odd with unusual settings": (non_default_session, other_odd_data),
        "empty": (spark, empty_data),
    }

    def compare(name, tables):
        session, data_dir = scenarios[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), SQL_STATEMENTS[name], data_dir
        )

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize(
    "tables", ["realistic", "odd", "odd with unusual settings", "empty"]
)
def test_query_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node.name].result()


def test_only_approximate_or_nondeterministic_queries_lack_reference_sql():
    queries_without_sql = {
        name
        for name in QUERIES.keys() - SQL_STATEMENTS.keys()
        if not name.startswith(("approx_", "learned_"))
    }
    assert queries_without_sql == {"stream_vehicle_dedupe"}
