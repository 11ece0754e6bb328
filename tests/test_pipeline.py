"""Scheduled runs: statuses, written results, failures that do not stop the run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from aurum.operators.dedup import ACCOUNT_COLUMNS, TRADE_COLUMNS
from aurum.operators.rollups import orders_by_user, weekly_orders
from aurum.plans import pipeline
from aurum.sources.tables import store_by_user
from tests.conftest import data_root
from tests.test_scale_rules import ACCOUNTS, TRADES


def test_run_analyses_writes_results_and_survives_a_failure(spark):
    folder = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="aurum-run-")
    extra = (
        ("orders_per_channel", "SELECT order_channel, COUNT(*) AS n FROM trades GROUP BY order_channel"),
        ("broken", "SELECT no_such_column FROM trades"),
    )
    status = {
        r["analysis"]: r
        for r in pipeline.run_analyses(
            spark,
            os.path.join(folder, "trades.parquet"),
            os.path.join(folder, "accounts.parquet"),
            out,
            extra_sql=extra,
        ).collect()
    }
    assert len(status) == 10
    for name in ("cohort_retention", "monthly_revenue", "demographic_breakdown", "orders_per_channel"):
        assert status[name]["status"] == "ok"
        assert spark.read.parquet(os.path.join(out, name)).count() == status[name]["row_count"]
    assert status["broken"]["status"] == "failed" and status["broken"]["row_count"] is None
    assert status["broken"]["message"]


def test_run_analyses_fails_early_without_tables(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="aurum-run-"), "nothing")
    with pytest.raises(FileNotFoundError):
        pipeline.run_analyses(spark, missing, missing, missing)


def test_nightly_refresh_reports_every_step(spark):
    folder = os.path.join(data_root(), "sf0.001")
    orders = spark.read.parquet(os.path.join(folder, "order_exports.parquet"))
    users = spark.read.parquet(os.path.join(folder, "user_exports.parquet"))
    out = tempfile.mkdtemp(prefix="aurum-nightly-")
    steps = [tuple(r) for r in pipeline.nightly_refresh(spark, orders, users, out).collect()]
    assert [s[0] for s in steps][:2] == ["ingest_orders", "ingest_users"]
    assert len(steps) == 10 and all(s[1] == "ok" for s in steps)
    # A load without any CSV file fails and the analyses are skipped.
    bad = orders.where("file_name NOT LIKE '%.csv'")
    skipped = [tuple(r) for r in pipeline.nightly_refresh(spark, bad, users, tempfile.mkdtemp()).collect()]
    assert skipped[0][1] == "failed" and all(s[1] == "skipped" for s in skipped[2:])


def test_sql_analysis_may_name_a_column_like_a_table(spark):
    from aurum.plans.pipeline import sql_analysis

    rows = spark.range(3)
    found = sql_analysis(spark, "WITH t AS (SELECT * FROM trades) SELECT COUNT(*) AS trades FROM t; ")(rows, rows)
    assert found.columns == ["trades"] and found.first()[0] == 3


def test_analyses_agree_on_orders_and_their_weekly_summary(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    trades, accounts = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("trades", "accounts"))
    weekly = store_by_user(weekly_orders(trades), str(tmp_path / "weekly"))
    assert weekly.agg({"orders": "sum"}).first()[0] == trades.count()
    for name, analysis in pipeline.standard_analyses():
        found = analysis(weekly, accounts)
        assert [tuple(r) for r in found.collect()] == [tuple(r) for r in analysis(trades, accounts).collect()], name
        assert not any("trades.parquet" in path for path in found.inputFiles())


def test_analyses_per_user_agree_on_orders_and_their_sums(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    trades, accounts = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("trades", "accounts"))
    # Made up: users without any dated order, and orders without a user.
    at, one = dt.datetime(2025, 3, 1), D(1)
    orders = [(-1, None), (-1, None), (-2, at), (-2, None), (None, at), (None, None)]
    odd = [(i, user, time, D(i), one, one, one, None, "o.csv") for i, (user, time) in enumerate(orders)]
    known = [(user, at, None, None, "web", None, None, 1, 3, one, one, one, "u.csv") for user in (-1, -2, -2, -3)]
    trades = trades.select(*TRADE_COLUMNS).union(spark.createDataFrame(odd * 2, TRADES))
    accounts = accounts.select(*ACCOUNT_COLUMNS).union(spark.createDataFrame(known, ACCOUNTS))
    users = store_by_user(orders_by_user(weekly_orders(trades)), str(tmp_path / "users"))
    assert users.count() <= 2 * trades.select("user_id").distinct().count()
    for name, analysis in pipeline.standard_analyses():
        if name in pipeline.PER_USER:
            found, expected = ([tuple(r) for r in analysis(orders, accounts).collect()] for orders in (users, trades))
            assert found == expected, name


def test_weekly_orders_are_read_once_for_all_analyses_per_user(spark, tmp_path, monkeypatch):
    read = {}

    def note(df, path):
        read[os.path.basename(path)] = {part for file in df.inputFiles() for part in file.split("/")}
        return 0

    monkeypatch.setattr(pipeline, "write_result", note)
    folder = os.path.join(data_root(), "sf0.001")
    pipeline.run_analyses(spark, *(os.path.join(folder, f"{n}.parquet") for n in ("trades", "accounts")), str(tmp_path))
    assert {name for name, parts in read.items() if "weekly_orders" in parts} == {"cohort_retention", "monthly_revenue", "channel_revenue"}
    assert not any("trades.parquet" in parts for parts in read.values()) and len(read) == 8


def test_analyses_replace_those_of_an_earlier_session(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    paths = [os.path.join(folder, f"{n}.parquet") for n in ("trades", "accounts")]
    for _ in range(2):
        assert pipeline.run_analyses(spark, *paths, str(tmp_path)).where("status = 'ok'").count() == 8
        for table in spark.catalog.listTables():
            if table.name.startswith("aurum_by_user"):
                spark.sql(f"DROP TABLE {table.name}")


def test_tables_stored_by_user_need_no_shuffle(spark, tmp_path):
    orders = spark.range(5000).selectExpr("id % 700 AS user_id", "id AS amount")
    stored = store_by_user(orders, str(tmp_path / "orders"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_user = stored.groupBy("user_id").sum("amount")
        assert "Exchange" not in per_user._jdf.queryExecution().executedPlan().toString()
        joined = stored.join(spark.range(700).withColumnRenamed("id", "user_id"), "user_id")
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # only the other side
        assert joined.count() == 5000 and per_user.count() == 700
        assert store_by_user(orders.limit(70), str(tmp_path / "orders")).count() == 70
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
