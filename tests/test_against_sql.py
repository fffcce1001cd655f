"""Compare every query that has a SQL equivalent with its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.jobs import (
    cleaning,
    cleaning_sql,
    leaderboard,
    leaderboard_sql,
    publishing,
    publishing_sql,
)
from tallyhouse.plans import (
    curves,
    curves_sql,
    features,
    features_sql,
    generation,
    generation_sql,
    lending,
    lending_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    targets,
    targets_sql,
    transactions,
    transactions_sql,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    session_settings,
)

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
MODULES = {
    curves: curves_sql,
    features: features_sql,
    generation: generation_sql,
    lending: lending_sql,
    quality: quality_sql,
    scores: scores_sql,
    targets: targets_sql,
    transactions: transactions_sql,
}
STATEMENTS = {
    query: getattr(sql_module, name.upper())
    for query_module, sql_module in MODULES.items()
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
} | {
    cleaning.clean_dataset: cleaning_sql.CLEANING_SUMMARY,
    publishing.csv_publish: publishing_sql.PUBLISH_STATS,
    leaderboard.leaderboard: leaderboard_sql.LEADERBOARD,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def checks(request, spark):
    """Check all selected queries on one dataset, concurrently to save time, and return a future per query.

    The edge-case dataset (``awkward_dir``) also exercises the code paths for large tables.
    """
    input_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_queries = [
        case["query"] for case in cases if case["checks"] == request.param
    ]

    def check_query(query):
        if query is leaderboard.leaderboard and request.param == "empty_dir":
            with pytest.raises(ValueError, match="No team was found"):
                query(spark, input_dir)
            return
        result_df = query(spark, input_dir)
        assert_matches_sql(result_df, input_dir, STATEMENTS[query])
        assert not [
            operator
            for operator in SLOW_OPERATORS
            if operator in get_physical_plan(result_df)
        ]

    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(check_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_sql(checks, query):
    checks[query].result()
