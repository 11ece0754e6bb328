"""The eight standard analyses on a small hand-built fixture with known answers.

The rows below are made up for the test.  They exercise week 00 against
week 01, the 7-day boundary to the second, a first order before the start
date, a verified user who never trades, an order before registration, an
undated order and an order of a user without an account.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aurum.plans import cohorts, revenue, segments

SINCE = dt.datetime(2025, 1, 1)
AS_OF = dt.datetime(2025, 7, 21)

ACCOUNTS = [
    ("u1", "2024-12-30 10:00:00", "organic", "F", 2, 4, "1000", "100"),
    ("u2", "2025-01-01 00:00:00", "organic", "M", 1, 2, "400", "0"),
    ("u3", "2025-01-07 00:00:00", "ads", None, 0, 1, "200", None),
    ("u4", "2024-12-01 00:00:00", None, "F", None, 2, None, "50"),
    ("u5", "2025-01-10 00:00:00", "referral", "M", 1, 0, "100", "0"),
    ("u6", None, "Unknown", "F", 0, 1, "300", "10"),
]

TRADES = [
    ("o1", "u1", "2025-01-01 10:00:00", "100", "50", "2", "0.01", "app"),
    ("o2", "u1", "2025-01-08 09:59:59", "200", "50", "4", "0.01", "app"),
    ("o3", "u1", "2025-01-08 10:00:00", "300", "60", "5", "0.02", "web"),
    ("o4", "u1", "2025-06-20 12:00:00", "400", "80", "5", "0.01", "app"),
    ("o5", "u2", "2025-01-05 12:00:00", "150", "50", "3", "0.01", "web"),
    ("o6", "u2", "2025-07-01 00:00:00", "90", "90", "1", "0", None),
    ("o7", "u3", "2025-01-06 00:00:00", "60", "60", "1", "0.02", "app"),
    ("o8", "u4", "2024-12-31 00:00:00", "40", "40", "1", "0.01", "web"),
    ("o9", "u4", "2025-02-01 00:00:00", "200", "50", "4", "0.01", "web"),
    ("o10", "u6", None, "500", "50", "10", "0.01", "app"),
    ("o11", "u9", "2025-01-07 00:00:00", "0", "0", "0", "0", "app"),
]


@pytest.fixture(scope="module")
def tables(spark):
    accounts = spark.createDataFrame(
        ACCOUNTS,
        "user_id string, registered_at string, signup_channel string, gender string, "
        "kyc_level int, profile_orders bigint, deposits string, withdrawals string",
    ).select(
        "user_id",
        F.to_timestamp_ntz("registered_at").alias("registered_at"),
        "signup_channel",
        "gender",
        "kyc_level",
        "profile_orders",
        F.col("deposits").cast("decimal(24,6)").alias("deposits"),
        F.col("withdrawals").cast("decimal(24,6)").alias("withdrawals"),
        F.lit("users.csv").alias("source_file"),
    )
    trades = spark.createDataFrame(
        TRADES,
        "order_id string, user_id string, ordered_at string, amount string, unit_price string, "
        "quantity string, fee_rate string, order_channel string",
    ).select(
        "order_id",
        "user_id",
        F.to_timestamp_ntz("ordered_at").alias("ordered_at"),
        F.col("amount").cast("decimal(24,6)").alias("amount"),
        F.col("unit_price").cast("decimal(24,6)").alias("unit_price"),
        F.col("quantity").cast("decimal(24,6)").alias("quantity"),
        F.col("fee_rate").cast("decimal(12,8)").alias("fee_rate"),
        "order_channel",
        F.lit("orders.csv").alias("source_file"),
    )
    return trades, accounts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cohort_retention(tables):
    trades, _ = tables
    assert rows(cohorts.cohort_retention(trades, SINCE)) == [
        ("2025-00", 2, 0, 2, 1.0, 3, 9.0, 450.0, 4.5, 50.0),
        ("2025-00", 2, 1, 1, 0.5, 1, 5.0, 300.0, 6.0, 60.0),
        ("2025-00", 2, 24, 1, 0.5, 1, 5.0, 400.0, 4.0, 80.0),
        ("2025-00", 2, 25, 1, 0.5, 1, 1.0, 90.0, 0.0, 90.0),
        ("2025-01", 2, 0, 2, 1.0, 2, 1.0, 60.0, 1.2, 30.0),
    ]


def test_cohort_null_user_row(spark, tables):
    trades, _ = tables
    extra = trades.limit(1).select(
        F.lit("o12").alias("order_id"),
        F.lit(None).cast("string").alias("user_id"),
        F.to_timestamp_ntz(F.lit("2025-01-02 00:00:00")).alias("ordered_at"),
        *[c for c in trades.columns if c not in ("order_id", "user_id", "ordered_at")],
    )
    result = rows(cohorts.cohort_retention(trades.unionByName(extra), SINCE))
    assert ("2025-00", 2, None, 0, 0.0, 0, None, None, None, None) in result


def test_monthly_revenue(tables):
    trades, _ = tables
    assert rows(revenue.monthly_revenue(trades)) == [
        ("2024-12", 1, 1, 1.0, 40.0, 0.4, 40.0, 40.0),
        ("2025-01", 4, 6, 15.0, 810.0, 11.7, 135.0, 45.0),
        ("2025-02", 1, 1, 4.0, 200.0, 2.0, 200.0, 50.0),
        ("2025-06", 1, 1, 5.0, 400.0, 4.0, 400.0, 80.0),
        ("2025-07", 1, 1, 1.0, 90.0, 0.0, 90.0, 90.0),
    ]


def test_channel_revenue(tables):
    trades, _ = tables
    assert rows(revenue.channel_revenue(trades)) == [
        ("app", 3, 5, 760.0, 8.2, 152.0, 253.33),
        ("web", 3, 4, 690.0, 9.9, 172.5, 230.0),
        ("Unknown", 1, 1, 90.0, 0.0, 90.0, 90.0),
    ]


def test_value_tiers(tables):
    trades, _ = tables
    assert rows(revenue.value_tiers(trades)) == [
        ("Top 20%", 1, 4, 1000.0, 64.94, 250.0),
        ("Upper-Mid 20–40%", 1, 2, 240.0, 15.58, 120.0),
        ("Mid 40–60%", 1, 2, 240.0, 15.58, 120.0),
        ("Lower-Mid 60–80%", 1, 1, 60.0, 3.9, 60.0),
        ("Bottom 20%", 1, 1, 0.0, 0.0, 0.0),
    ]


def test_rfm_segments(tables):
    trades, _ = tables
    assert rows(segments.rfm_segments(trades, AS_OF)) == [
        ("Regular Trader", "Warm (31–90d)", 1, 4.0, 1000.0, 250.0, 31.0, 170.0),
        ("Occasional Trader", "Active (≤30d)", 1, 2.0, 240.0, 120.0, 20.0, 177.0),
        ("Occasional Trader", "At Risk (91–180d)", 1, 2.0, 240.0, 120.0, 170.0, 32.0),
        ("One-Time Buyer", "Churned (>180d)", 2, 1.0, 30.0, 30.0, 196.0, 0.0),
    ]


def test_verification_comparison(tables):
    trades, accounts = tables
    assert rows(segments.verification_comparison(accounts, trades)) == [
        ("Verified", 3, 2, 0.6667, 2.9, 700.0, 57.14),
        ("Unverified", 3, 3, 1.0, 1.5, 250.0, 36.67),
    ]
    by_user = rows(segments.verification_comparison_by_user(accounts, trades))
    assert [r[4:] for r in by_user] == [(2.0, 500.0, 33.33), (1.3, 250.0, 30.0)]


def test_demographic_breakdown(tables):
    _, accounts = tables
    assert rows(segments.demographic_breakdown(accounts)) == [
        ("F", "Unknown", 2, 1.5, 300.0, 0),
        ("F", "organic", 1, 4.0, 1000.0, 1),
        ("M", "organic", 1, 2.0, 400.0, 1),
        ("M", "referral", 1, 0.0, 100.0, 1),
        ("Unknown", "ads", 1, 1.0, 200.0, 0),
    ]


def test_tiles_with_few_users(spark):
    rows_in = [(f"u{i}", Decimal(i)) for i in range(7)]
    df = spark.createDataFrame(rows_in, "user_id string, amount decimal(24,6)").select(
        "user_id",
        F.lit("o").alias("order_id"),
        F.to_timestamp_ntz(F.lit("2025-01-01 00:00:00")).alias("ordered_at"),
        "amount",
        F.lit(1).cast("decimal(24,6)").alias("unit_price"),
        F.lit(1).cast("decimal(24,6)").alias("quantity"),
        F.lit(0).cast("decimal(12,8)").alias("fee_rate"),
    )
    sizes = [r[1] for r in rows(revenue.value_tiers(df))]
    assert sizes == [2, 2, 1, 1, 1]
    three = [r[0] for r in rows(revenue.value_tiers(df.where(F.col("user_id").isin("u1", "u2", "u3"))))]
    assert three == ["Top 20%", "Upper-Mid 20–40%", "Mid 40–60%"]
