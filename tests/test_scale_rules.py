"""No row, text or month is cut off, and a hot account is spread over several tasks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aurum import session
from aurum.operators.dedup import ACCOUNT_COLUMNS
from aurum.operators.joins import join_users
from aurum.plans import history, pipeline, quality, revenue

TRADES = (
    "order_id long, user_id long, ordered_at timestamp_ntz, amount decimal(24,6), unit_price decimal(24,6), "
    "quantity decimal(24,6), fee_rate decimal(12,8), order_channel string, source_file string"
)
ACCOUNTS = (
    "user_id long, registered_at timestamp_ntz, birthdate string, gender string, signup_channel string, "
    "prior_channels string, account_type string, kyc_level int, profile_orders long, deposits decimal(24,6), "
    "withdrawals decimal(24,6), asset_withdrawals decimal(24,6), source_file string"
)


def order(order_id, at, amount="10", channel="web", price="1", grams="10"):
    return (order_id, 1, at, Decimal(amount), Decimal(price), Decimal(grams), Decimal("0.01"), channel, "f.csv")


def test_orders_of_one_account_reach_more_tasks_as_they_grow(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40KB",
    }
    tasks = []
    session.prepare(spark)
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for size in (40_000, 160_000):
            hot = F.when(F.col("id") % 8 > 0, 1).otherwise(F.col("id") + 8)
            orders = spark.range(0, size, 1, size // 5_000).select(
                F.col("id").alias("order_id"), hot.alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("note")
            )
            users = orders.groupBy("user_id").agg(F.count("*").alias("n"))
            joined = join_users(orders, users)
            per_task = joined.where("n > 1").groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("note"))
            sizes = [r["rows"] for r in per_task.collect()]
            assert sum(sizes) == size * 7 // 8 and joined.count() == size
            assert max(sizes) < sum(sizes) * 0.6
            tasks.append(len(sizes))
            # An aggregate per user follows in many plans, and must not keep the join from being split.
            per_user = joined.groupBy("user_id", "n").agg(F.max("note"))
            assert per_user.count() == size // 8 + 1
            per_user.collect()
            assert "skew=true" in per_user._jdf.queryExecution().executedPlan().toString()
        assert join_users(orders, users.where("n > 1"), "left_anti").count() == size // 8
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert tasks[1] >= 2 * tasks[0] >= 4


def test_long_error_text_is_kept(spark, tmp_path):
    def fail(trades, accounts):
        raise ValueError("x" * 5000)

    statuses = pipeline._run_steps(None, None, str(tmp_path), [("a", fail)])
    assert statuses[0][3] == "ValueError: " + "x" * 5000


def test_expected_value_is_rounded_once(spark):
    rows = [order(1, None, "999", price="73.0323", grams="5.0681")]
    found = quality.trade_value_mismatch(spark.createDataFrame(rows, TRADES)).first()
    assert found.expected_amount == Decimal("370.13")


def test_account_merge_keeps_users_missing_from_the_new_export(spark, tmp_path):
    def account(user_id, orders, file):
        return (user_id, None, None, None, "web", None, "individual", 1, orders, None, None, None, file)

    def merge(*rows):
        found = history.merge_accounts(spark.createDataFrame(rows, ACCOUNTS), str(tmp_path / "accounts"))
        assert found.columns == ACCOUNT_COLUMNS
        return sorted((r.user_id, r.profile_orders, r.source_file) for r in found.collect())

    assert merge(account(1, 5, "a"), account(2, 7, "a")) == [(1, 5, "a"), (2, 7, "a")]
    after = [(1, 5, "a"), (2, 9, "b"), (3, 1, "b")]
    assert merge(account(2, 9, "b"), account(3, 1, "b")) == after
    assert merge(account(2, 9, "b"), account(3, 1, "b")) == after
    assert merge(account(1, 4, "0")) == after

    # A merge that was stopped while it wrote leaves a folder that no later one may trip over or read.
    (tmp_path / "accounts" / "data" / "5-stopped").mkdir()
    assert merge(account(3, 2, "c")) == [(1, 5, "a"), (2, 9, "b"), (3, 2, "c")]


def test_large_prices_and_quantities(spark):
    day = dt.datetime(2025, 1, 1, 5)
    rows = [order(1, day, price="120000000", grams="1"), order(2, day, price="60", grams=str(10**12))]
    trades = spark.createDataFrame(rows, TRADES)
    bar = revenue.daily_gold_price(trades).first()
    assert bar.high == 120_000_000 and abs(bar.vwap - 60.0001) < 1e-9
    found = {r.order_id: r.expected_amount for r in quality.trade_value_mismatch(trades).collect()}
    assert found == {1: 120_000_000, 2: 60 * 10**12}
    huge = spark.createDataFrame([order(1, day, price="9" * 18, grams="9" * 18)], TRADES)
    assert revenue.daily_gold_price(huge).count() == 1 and quality.trade_value_mismatch(huge).count() == 0
