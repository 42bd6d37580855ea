"""Every query returns what its SQL states: the same columns, types and rows."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from roadflow.plans.registry import MODULES, discover_queries
from tests.comparing import assert_matches_sql

# These are tested against brute force, their stated bounds or held-out figures instead.
QUERIES_WITHOUT_SQL = {
    "approx_mdt_quantiles",
    "approx_reporting_points",
    "route_index_interval",
    "series_gap_estimates",
    "summer_mdt_forecast",
    "seasonal_profile_clusters",
    "holiday_road_scores",
    "point_nearest_route",
    "publish_route_map",
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
DATASETS = ("generated_dir", "awkward_dir", "empty_dir")


@pytest.mark.parametrize(
    "module", MODULES, ids=lambda module: module.__name__.split(".", 2)[2]
)
def test_queries_match_their_sql(spark, request, subtests, module):
    folders = {dataset: request.getfixturevalue(dataset) for dataset in DATASETS}
    statements = importlib.import_module(f"{module.__name__}_sql")

    def compare(name, dataset):
        result = getattr(module, name)(spark, folders[dataset])
        assert_matches_sql(result, getattr(statements, name.upper()), folders[dataset])
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [step for step in UNSCALABLE_OPERATORS if step in plan]

    names = [
        name for name in discover_queries(module) if name not in QUERIES_WITHOUT_SQL
    ]
    with ThreadPoolExecutor(10) as pool:
        comparisons = {
            case: pool.submit(compare, *case) for case in product(names, DATASETS)
        }
    for (name, dataset), comparison in comparisons.items():
        with subtests.test(name, dataset=dataset):
            comparison.result()
