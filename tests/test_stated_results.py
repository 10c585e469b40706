"""Check that every job and report returns the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mergeproof.plans import (
    extract,
    extract_sql,
    incremental,
    incremental_sql,
    previews,
    previews_sql,
    reconcile,
    reconcile_sql,
    regression,
    regression_sql,
    rehearsal,
    rehearsal_sql,
    repair,
    repair_sql,
    transform,
    transform_sql,
    validate,
    validate_sql,
)
from mergeproof.reports import (
    findings,
    findings_sql,
    history,
    history_sql,
    readiness,
    readiness_sql,
    relations,
    relations_sql,
    rule_effects,
    rule_effects_sql,
    totals,
    totals_sql,
    tracing,
    tracing_sql,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, configured

SQL_MODULES = {
    extract: extract_sql,
    incremental: incremental_sql,
    previews: previews_sql,
    reconcile: reconcile_sql,
    regression: regression_sql,
    rehearsal: rehearsal_sql,
    repair: repair_sql,
    transform: transform_sql,
    validate: validate_sql,
    findings: findings_sql,
    history: history_sql,
    readiness: readiness_sql,
    relations: relations_sql,
    rule_effects: rule_effects_sql,
    totals: totals_sql,
    tracing: tracing_sql,
}
# The constant NAME_SQL holds the reference SQL for the function ``name``.
CASES = {
    function: getattr(sql_module, f"{name.upper()}_SQL")
    for module, sql_module in SQL_MODULES.items()
    for name, function in vars(module).items()
    if hasattr(sql_module, f"{name.upper()}_SQL")
}


def test_every_sql_constant_has_matching_query():
    names = {name for module in SQL_MODULES.values() for name in vars(module)}
    sql_names = {name for name in names if name.endswith("_SQL")}
    assert sql_names == {f"{query.__name__.upper()}_SQL" for query in CASES}


def check_selected(spark, exports, request, test_function) -> dict:
    """Check a test's selected queries against their reference SQL and return a future per query.

    The checks run concurrently because a single query leaves cores idle.
    """

    def check_query(query):
        assert_matches_sql(query(spark, exports), exports, CASES[query])

    tests = [test for test in request.session.items if test.function is test_function]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {query: pool.submit(check_query, query) for query in queries}


@pytest.fixture(scope="module")
def outcomes(spark, exports, request):
    return check_selected(spark, exports, request, test_result_is_as_stated)


@pytest.fixture(scope="module")
def large_outcomes(spark, exports, request):
    with configured(spark, LARGE_TABLE_SETTINGS):
        return check_selected(
            spark, exports, request, test_result_is_the_same_for_large_tables
        )


@pytest.mark.parametrize("query", CASES)
def test_result_is_as_stated(outcomes, query):
    outcomes[query].result()


# Skip previews: each is one step of a transform, whose own test case already covers the joins.
@pytest.mark.parametrize(
    "query", [query for query in CASES if query.__module__ != previews.__name__]
)
def test_result_is_the_same_for_large_tables(large_outcomes, query):
    large_outcomes[query].result()
