"""Tests that compare each exact query with its reference implementation and equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from cuadre.queries.catalog import QUERIES, equivalent_sql
from cuadre.session import map_concurrently
from tests.compare import (
    assert_same_rows,
    describe_schema,
    get_physical_plan,
    get_query_reference_pairs,
    collect_rows,
)
from tests.exports import write_export
from tests.plain.data import ReferenceData
from tests.schemas import SCHEMAS

EXACT_QUERIES = get_query_reference_pairs()
APPROXIMATE_QUERIES = {
    "approx_active_clients",
    "approx_amount_quantiles",
    "days_to_pay_model",
    "payment_anomalies",
    "payment_review_model",
    "product_category_model",
    "quote_win_model",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(
    request, spark, unhelpful_spark, sample_dir, awkward_dir, tmp_path_factory
):
    """Yield one export's reference data and a future for each selected query, keyed by query name."""
    session, path = {
        "sample": (spark, sample_dir),
        "awkward": (unhelpful_spark, awkward_dir),
        "empty": (spark, write_export(tmp_path_factory.mktemp("empty"))),
    }[request.param]

    def run_query(name):
        result = QUERIES[name](session, path)
        return get_physical_plan(result), describe_schema(result), collect_rows(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield ReferenceData(path), {
        case["name"]: pool.submit(run_query, case["name"])
        for case in cases
        if case["outcomes"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_implementation(outcomes, name):
    data, futures = outcomes
    plan, schema, rows = futures[name].result()
    assert schema == SCHEMAS[name]
    assert_same_rows(rows, EXACT_QUERIES[name][1](data))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_only_approximate_queries_lack_reference_implementation():
    assert QUERIES.keys() - EXACT_QUERIES.keys() == APPROXIMATE_QUERIES


def test_approximate_queries_return_expected_schema_on_empty_input(spark, tmp_path):
    path = write_export(tmp_path)
    schemas = map_concurrently(
        spark,
        lambda name: describe_schema(QUERIES[name](spark, path)),
        APPROXIMATE_QUERIES,
    )
    assert schemas == {name: SCHEMAS[name] for name in APPROXIMATE_QUERIES}


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for file in Path(sample_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


@pytest.mark.parametrize("name", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(spark, sample_dir, database, name):
    result = QUERIES[name](spark, sample_dir)
    expected = database.sql(equivalent_sql(name))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
