"""Invariants of the analyses on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aurum.plans import cohorts, revenue, segments
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return (
        spark.read.parquet(os.path.join(folder, "trades.parquet")),
        spark.read.parquet(os.path.join(folder, "accounts.parquet")),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("parts", [1, 13])
def test_results_do_not_depend_on_partitioning(tables, parts):
    trades, accounts = tables
    spread = trades.repartition(parts)
    assert rows(revenue.value_tiers(spread)) == rows(revenue.value_tiers(trades))
    assert rows(cohorts.cohort_retention(spread)) == rows(cohorts.cohort_retention(trades))
    assert rows(segments.verification_comparison(accounts.repartition(parts), spread)) == rows(
        segments.verification_comparison(accounts, trades)
    )


def test_first_week_retains_everyone(tables):
    trades, _ = tables
    first = cohorts.cohort_retention(trades).where(F.col("week_offset") == 0).collect()
    assert first and all(r["retention_rate"] == 1.0 and r["retained_users"] == r["cohort_size"] for r in first)


def test_revenue_totals_agree(tables):
    trades, _ = tables
    monthly = sum(r["gross_revenue"] for r in revenue.monthly_revenue(trades).collect())
    channel = sum(r["gross_revenue"] for r in revenue.channel_revenue(trades).collect())
    tiers = sum(r["total_revenue"] for r in revenue.value_tiers(trades).collect())
    exact = float(trades.where(F.col("ordered_at").isNotNull()).agg(F.sum("amount")).first()[0])
    users = trades.where(F.col("ordered_at").isNotNull()).select("user_id").distinct().count()
    assert abs(monthly - exact) <= 0.005 * 40
    assert abs(channel - exact) <= 0.005 * 20
    assert abs(tiers - exact) <= 0.005 * users + 0.01
    sizes = [r["num_users"] for r in revenue.value_tiers(trades).collect()]
    assert max(sizes) - min(sizes) <= 1
