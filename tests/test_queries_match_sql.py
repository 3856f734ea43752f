"""Check that every query with a DuckDB equivalent returns the same schema and rows in both engines."""

import pytest

from ordermill.queries import get_query_catalog, sql
from tests import awkward
from tests.support import assert_same_table, run_sql, write_archive

QUERIES = get_query_catalog()


@pytest.fixture(scope="module")
def awkward_archive(spark, tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"),
        raw_orders=awkward.export(3000, seed=1),
        reissued_orders=awkward.export(400, seed=2),
        order_feed=awkward.feed(1200, seed=3),
        order_files=list(awkward.deliveries(24, seed=4).items()),
        country_aliases=awkward.COUNTRY_ALIASES,
    )


@pytest.fixture(scope="module")
def empty_archive(spark, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))


def assert_query_matches_sql(spark, archive, name):
    actual = QUERIES[name](spark, str(archive)).toArrow()
    assert_same_table(actual, run_sql(archive, sql.build_statement(name)))
    return actual


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert assert_query_matches_sql(spark, sample_data / "sf0.01", name).num_rows > 0


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_cases(spark, as_on_large_data, awkward_archive, name):
    assert assert_query_matches_sql(spark, awkward_archive, name).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_archive, name):
    if name in sql.names():
        assert_query_matches_sql(spark, empty_archive, name)
    elif name == "forecast_daily_revenue":
        assert {
            row.forecast for row in QUERIES[name](spark, empty_archive).collect()
        } == {0.0}
    else:
        assert QUERIES[name](spark, empty_archive).isEmpty()


def test_all_queries_are_documented_and_registered():
    assert all(query.__doc__ for query in QUERIES.values())
    assert set(sql.names()) <= set(QUERIES)
