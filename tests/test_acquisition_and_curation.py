"""Activation, channel credit, curated orders and restatements on small tables with known answers.

All users and orders are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from aurum.plans import acquisition, curation
from tests.conftest import data_root
from tests.test_scale_rules import ACCOUNTS, TRADES


def account(user_id, registered=None, channel="web", prior=None, file="u.csv"):
    return (user_id, registered, None, None, channel, prior, "individual", 1, 0, None, None, None, file)


def order(order_id, user_id, at, amount, file="o.csv", price="1", grams=None, rate="0.01"):
    return (order_id, user_id, at, D(amount), D(price), D(grams or amount), D(rate), "web", file)


def test_activation_curve_of_ten_users(spark):
    end = dt.datetime(2026, 1, 1)
    # Days to the first order, or None with the days that the user was watched.
    users = [(1, None), (3, None), (3, None), (None, 3), (5, None), (None, 6), (None, 7), (8, None), (None, 30), (0, None)]
    accounts, orders = [], []
    for i, (day, watched) in enumerate(users):
        registered = end - dt.timedelta(days=watched if day is None else 100, hours=1)
        accounts.append(account(i, registered))
        if day is not None:
            at = registered + dt.timedelta(days=day, minutes=5)
            orders += [order(i, i, at, "1"), order(i, i, at, "1"), order(100 + i, i, at + dt.timedelta(days=9), "1")]
    orders[-3:] = [order(9, 9, accounts[9][1] - dt.timedelta(days=20), "1")]  # ordered before registering: day 0
    accounts += [account(50, end), account(51, None), account(52, end - dt.timedelta(days=2), None)]
    orders += [order(60, 8, end, "1"), order(61, 8, None, "1")]  # neither counts before the end
    found = acquisition.activation_curve(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(orders, TRADES))
    rows = [(r.channel, r.day, r.at_risk, r.activated, round(r.activated_share, 9)) for r in found.collect()]

    waits = sorted((watched if day is None else day, day is not None) for day, watched in users)
    expected, staying = [], 1.0
    for day in sorted({d for d, ordered in waits if ordered}):
        at_risk, activated = sum(d >= day for d, _ in waits), sum(d == day and o for d, o in waits)
        staying *= 1 - activated / at_risk
        expected.append(("web", day, at_risk, activated, round(1 - staying, 9)))
    assert rows == expected
    assert [r[4] for r in rows][:3] == [0.1, 0.2, 0.4]


def test_activation_share_never_falls(spark):
    folder = os.path.join(data_root(), "sf0.01")
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("accounts", "trades"))
    last = {}
    for r in acquisition.activation_curve(*tables).collect():
        assert last.get(r.channel, 0) <= r.activated_share <= 1
        last[r.channel] = r.activated_share


def test_channel_credit_adds_up(spark):
    day = dt.datetime(2025, 1, 1)
    accounts = [
        account(1, channel="Web ", prior="ads, Mail,ads,,Unknown"),
        account(2, channel=None, prior="mail"),
        account(3, channel="unknown", prior=None),
        account(4, channel="ads", prior=""),
        account(1, channel="old", prior="old", file="a.csv"),
    ]
    orders = [order(1, 1, day, "30"), order(1, 1, day, "30"), order(2, 1, None, "500"), order(3, 2, day, "7"), order(4, 3, day, "5")]
    orders += [order(5, 99, day, "1000"), order(6, None, day, "1000")]  # no account
    found = acquisition.touchpoint_attribution(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(orders, TRADES))
    rows = {r.channel: tuple(r)[1:] for r in found.collect()}
    assert rows == {
        "ads": (2, 1, 60.0, 0.0, 30.0, pytest.approx(0.3)),
        "mail": (2, 2, 7.0, 7.0, 22.0, pytest.approx(0.22)),
        "web": (1, 1, 0.0, 60.0, 15.0, pytest.approx(0.15)),
        "unknown": (1, 1, 5.0, 5.0, 5.0, pytest.approx(0.05)),
    }
    assert [sum(r[i] for r in rows.values()) for i in (2, 3, 4)] == [72.0] * 3


def test_repairs_and_reasons(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    cases = {  # order, then (amount, price, grams), repaired and reasons
        1: (order(1, 1, day, "100", price="50", grams="2"), ("100", "50", "2"), False, []),
        2: (order(2, 1, day, "0", price="3.335", grams="1"), ("3.34", "3.335", "1"), True, []),
        3: (order(3, 1, day, "10", price="0", grams="3"), ("10", "3.3333", "3"), True, []),
        4: (order(4, 1, day, "10", price="3", grams="0"), ("10", "3", "3.3333"), True, []),
        5: (order(5, 1, day, "1.99", price="50", grams="40"), ("1990", "50", "40"), True, []),
        6: (order(6, 1, day, "1.97", price="50", grams="40"), ("1.97", "50", "40"), False, ["bad_value"]),
        7: (order(7, 1, day, "0", price="0", grams="3"), ("0", "0", "3"), False, ["bad_value"]),
        8: (order(8, 1, None, "10", price="5", grams="2"), ("10", "5", "2"), False, ["no_time"]),
        9: (order(9, 77, day, "10", price="5", grams="2"), ("10", "5", "2"), False, ["no_account"]),
        10: (order(10, None, None, "-10", price="5", grams="2"), ("-10", "5", "2"), False, ["no_time", "no_user", "no_account", "bad_value"]),
        11: (order(11, 1, day, "9.9", price="5", grams="2"), ("9.9", "5", "2"), False, []),
    }
    rows = [case[0] for case in cases.values()] + [order(1, 1, day, "7", "a.csv")]  # an earlier export of order 1
    found = curation.store_curated_trades(
        spark.createDataFrame(rows, TRADES), spark.createDataFrame([account(1), account(1)], ACCOUNTS), str(tmp_path / "c")
    ).collect()
    got = {r.order_id: ((r.amount, r.unit_price, r.quantity), r.repaired, r.reasons) for r in found}
    assert got == {i: (tuple(map(D, numbers)), repaired, reasons) for i, (_, numbers, repaired, reasons) in cases.items()}
    trusted, held = (spark.read.parquet(str(tmp_path / "c" / f"table={t}")) for t in ("trusted", "quarantine"))
    assert {r.order_id for r in trusted.collect()} == {1, 2, 3, 4, 5, 11}
    assert trusted.schema["amount"].dataType.simpleString() == "decimal(24,6)" and held.count() == 5


def test_curated_orders_are_not_shuffled_by_user(spark):
    day = dt.datetime(2025, 1, 1)
    orders = [order(i, i % 50 or None, day, "10") for i in range(200)] + [order(i, 10**9 + i % 2, day, "10") for i in range(200, 210)]
    accounts = spark.createDataFrame([account(None), account(1)], ACCOUNTS)
    accounts = accounts.unionByName(spark.range(2, 50_000).withColumnRenamed("id", "user_id"), allowMissingColumns=True)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # too little for a list of all accounts
    try:
        curated = curation.curated_trades(spark.createDataFrame(orders, TRADES), accounts)
        assert "hashpartitioning(user_id" not in curated._jdf.queryExecution().executedPlan().toString()
        found = {r.order_id: r.reasons for r in curated.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    expected = {i: [] if i % 50 else ["no_user", "no_account"] for i in range(200)}
    assert found == expected | dict.fromkeys(range(200, 210), ["no_account"])


def test_restatements_since_the_close(spark):
    jan, feb = dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1)
    files = {name: f"orders_{date}.csv" for name, date in {"close": "2025-02-07", "late": "2025-02-08", "march": "2025-03-08"}.items()}
    rows = [
        order(1, 1, jan, "10", files["close"]),  # unchanged
        order(2, 1, jan, "20", files["close"]), order(2, 1, jan, "25", files["late"]),  # revised
        order(3, 1, jan, "40", files["close"]), order(3, 1, feb, "40", files["late"]),  # moved to February before its close
        order(4, 1, jan, "80", files["late"]),  # late
        order(5, 1, jan, "160", files["close"]), order(5, 1, None, "160", files["march"]),  # lost its date
        order(6, 1, feb, "320", "undated.csv"),  # known only now
        order(7, 1, feb, "1", "x_2025-13-01_2025-02-20.csv"),  # the first valid date counts
        order(8, 1, None, "5", files["close"]),
    ]
    found = {r.month: tuple(r)[1:] for r in curation.monthly_close_restatements(spark.createDataFrame(rows, TRADES)).collect()}
    assert found == {
        #          close, now, added, removed, changed, revenue at close and now, change in percent
        "2025-01": (4, 3, 1, 2, 1, 230.0, 115.0, -50.0),
        "2025-02": (2, 3, 1, 0, 0, 41.0, 361.0, 780.49),
    }
    assert all(now == close + added - removed for close, now, added, removed, *_ in found.values())
