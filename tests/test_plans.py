"""Physical plans of the main jobs stay on the JVM and avoid quadratic or full-outer joins."""

import pytest

from cohortrec.plans import jobs
from tests.conftest import tables_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "FullOuter", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["build_ratings", "recent_anchor", "item_similarity", "score_unseen",
                                  "anchor_candidates", "recommend_with_published_factors",
                                  "recommend_distinct_items_published", "anchor_similar_items",
                                  "usage_quality_report"])
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_usage_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.recent_anchor(spark, tables_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "usage_log" in line and "FileScan" in line]
    assert scans and all("logged_at" not in line for line in scans)
    assert all("PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)" in line for line in scans)
