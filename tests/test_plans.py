"""Plan shape: JVM-side expressions, no cartesian joins, pruned and filtered scans."""

from __future__ import annotations

import os

import pytest

from aurum import jobs
from tests.conftest import data_root

QUERIES = [
    "cohort_retention",
    "conversion_funnel",
    "monthly_revenue",
    "channel_revenue",
    "rfm_segments",
    "verification_comparison",
    "demographic_breakdown",
    "channel_crosstab",
    "days_to_second_order",
    "orphan_trades",
    "rolling_active_traders",
    "ingest_orders",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_is_pruned_and_filtered(spark):
    df = jobs.monthly_revenue(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(ordered_at)]" in text
    assert "order_channel" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_distinct_users_need_no_expand(spark):
    text = plan_text(jobs.monthly_revenue(spark, os.path.join(data_root(), "sf0.001")))
    assert "Expand" not in text


def test_value_tiers_rank_without_single_partition_window(spark):
    df = jobs.value_tiers(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "ntile" not in text.lower()
