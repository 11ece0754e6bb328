"""Approximate dashboards stay within their stated bounds against exact brute force."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from aurum.plans import approximate
from tests.conftest import data_root


@pytest.fixture(scope="module")
def trades(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "trades.parquet"))


def rank_window_ok(values: list[float], picked: float, q: float) -> bool:
    """True when ``picked`` is one of ``values`` at a rank within ±1 % of n of q × n."""
    ordered = sorted(values)
    n = len(ordered)
    lo = bisect.bisect_left(ordered, picked)
    hi = bisect.bisect_right(ordered, picked)
    if lo == hi:
        return False
    target = q * n
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_distinct_traders_within_five_percent(trades):
    approx = {
        (r["month"], r["channel"]): (r["approx_traders"], r["orders"])
        for r in approximate.approx_monthly_active_traders(trades).collect()
    }
    exact = (
        trades.where(F.col("ordered_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.date_format("ordered_at", "yyyy-MM").alias("month"), F.coalesce("order_channel", F.lit("Unknown")).alias("channel"))
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("orders"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        est, orders = approx[(r["month"], r["channel"])]
        assert orders == r["orders"]
        assert abs(est - r["users"]) <= 0.05 * r["users"]
        if r["users"] == 1:
            assert est == 1


def test_order_value_percentiles_rank_window(trades):
    rows = trades.where(F.col("ordered_at").isNotNull()).select(
        F.date_format("ordered_at", "yyyy-MM").alias("month"), F.col("amount").cast("double").alias("a")
    ).collect()
    by_month: dict[str, list[float]] = {}
    for r in rows:
        by_month.setdefault(r["month"], []).append(r["a"])
    for r in approximate.order_value_percentiles(trades).collect():
        values = by_month[r["month"]]
        assert r["orders"] == len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert rank_window_ok(values, v, q), (r["month"], q)


def test_tier_bounds_rank_window(trades):
    totals = [
        float(r[0])
        for r in trades.where(F.col("ordered_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount"))
        .select(F.col("sum(amount)"))
        .collect()
    ]
    out = approximate.approx_value_tier_bounds(trades).collect()
    assert [r["quantile"] for r in out] == [0.2, 0.4, 0.6, 0.8]
    cuts = [r["cut_value"] for r in out]
    assert cuts == sorted(cuts)
    for r in out:
        assert r["users"] == len(totals)
        assert rank_window_ok(totals, r["cut_value"], r["quantile"])


def test_heavy_hitters_bounds(trades):
    known = trades.where(F.col("user_id").isNotNull())
    n = known.count()
    counts = {r[0]: r[1] for r in known.groupBy("user_id").count().collect()}
    got = {r["user_id"]: r for r in approximate.heavy_hitter_traders(trades).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, r in got.items():
        assert abs(r["approx_orders"] - counts[user]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["approx_orders"] / n)


ACTIVATION_LAGS_SQL = """
WITH per_user AS (
    SELECT user_id, MIN(ordered_at) AS first_at
    FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT COALESCE(a.signup_channel, 'Unknown') AS channel,
       (epoch_us(p.first_at) - epoch_us(a.registered_at)) / 86400000000.0 AS lag
FROM accounts a
JOIN per_user p ON p.user_id = a.user_id
WHERE a.registered_at IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activation_lag_percentiles_rank_window(spark, folder):
    from aurum import jobs
    from tests.helpers import duck_rows

    path = os.path.join(data_root(), folder)
    _, rows = duck_rows(ACTIVATION_LAGS_SQL, path)
    by_channel: dict[str, list[float]] = {}
    for channel, lag in rows:
        by_channel.setdefault(channel, []).append(float(lag))
    out = jobs.activation_lag_percentiles(spark, path).collect()
    assert sorted(r["channel"] for r in out) == sorted(by_channel)
    for r in out:
        lags = by_channel[r["channel"]]
        assert r["activated"] == len(lags)
        assert r["median_days"] <= r["p90_days"]
        assert rank_window_ok(lags, r["median_days"], 0.5), r["channel"]
        assert rank_window_ok(lags, r["p90_days"], 0.9), r["channel"]
