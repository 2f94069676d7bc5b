"""Cross-check every exact query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from advancebook.crosscheck import get_crosscheck_sql
from advancebook.registry import get_all_queries
from tests.support import assert_matches_sql, get_physical_plan, settings

QUERIES = get_all_queries()
EXACT_QUERIES = [name for name, query in QUERIES.items() if get_crosscheck_sql(query)]
ORDERED_QUERIES = {
    "monthly_top_companies",
    "status_summary",
    "status_matrix",
    "distinct_cities",
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

# The edge-case dataset disables auto-broadcast to mimic large tables and uses a large UTC offset.
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Apia",
    },
    "empty_dir": {},
}


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(
        result_df, QUERIES[name], data_dir, ordered=name in ORDERED_QUERIES
    )
    plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def outcomes(request, spark):
    """Run one dataset's selected checks concurrently for speed and return the completed futures."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}
    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir)
            for name in EXACT_QUERIES
            if f"test_query_equals_its_sql[{request.param}-{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_equals_its_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERIES]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
