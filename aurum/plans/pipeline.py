"""Scheduled runs: the eight standard analyses, and the nightly load-then-analyse refresh.

Each analysis result is written as its own table; a failure is recorded
and the run continues.  Row counts come from the written files, so each
result is computed once.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aurum.operators.rollups import orders_by_user, weekly_orders
from aurum.plans import cohorts, funnel, revenue, segments
from aurum.plans.reports import live_query
from aurum.sources import ingest
from aurum.sources.tables import replace_table, scan_table, store_by_user

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)

DEFAULT_SINCE = dt.datetime(2025, 1, 1)
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)

Analysis = Callable[[DataFrame, DataFrame], DataFrame]


def standard_analyses(
    since: dt.datetime = DEFAULT_SINCE, as_of: dt.datetime = DEFAULT_AS_OF
) -> list[tuple[str, Analysis]]:
    """The eight standard analyses as (name, function of trades and accounts)."""
    return [
        ("cohort_retention", lambda t, a: cohorts.cohort_retention(t, since)),
        ("conversion_funnel", lambda t, a: funnel.conversion_funnel(a, t)),
        ("monthly_revenue", lambda t, a: revenue.monthly_revenue(t)),
        ("channel_revenue", lambda t, a: revenue.channel_revenue(t)),
        ("value_tiers", lambda t, a: revenue.value_tiers(t)),
        ("rfm_segments", lambda t, a: segments.rfm_segments(t, as_of)),
        ("verification_comparison", lambda t, a: segments.verification_comparison(a, t)),
        ("demographic_breakdown", lambda t, a: segments.demographic_breakdown(a)),
    ]


# Analyses that need the orders only as sums per user.
PER_USER = {"conversion_funnel", "value_tiers", "rfm_segments", "verification_comparison"}


def write_result(df: DataFrame, path: str) -> int:
    """Write a result table, replacing it, and return the rows written."""
    return replace_table(df, path)


PARALLEL_ANALYSES = 4


def _run_one(
    trades: DataFrame, accounts: DataFrame, out_dir: str, name: str, fn: Analysis
) -> tuple[str, str, int | None, str | None]:
    try:
        rows = write_result(fn(trades, accounts), os.path.join(out_dir, name))
        return (name, "ok", rows, None)
    except Exception as exc:  # one failed analysis must not stop the others
        return (name, "failed", None, f"{type(exc).__name__}: {exc}")


def _run_steps(
    trades: DataFrame,
    accounts: DataFrame,
    out_dir: str,
    analyses: list[tuple[str, Analysis]],
    parallel: int = PARALLEL_ANALYSES,
) -> list[tuple[str, str, int | None, str | None]]:
    """Run independent analyses as concurrent Spark jobs; statuses keep the given order.

    The analyses share nothing but their inputs, so submitting a few at a
    time keeps the cluster busy while small jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_run_one, trades, accounts, out_dir, n, fn) for n, fn in analyses]
        return [f.result() for f in futures]


def _run_standard(
    trades: DataFrame, accounts: DataFrame, out_dir: str, since: dt.datetime, as_of: dt.datetime
) -> list[tuple[str, str, int | None, str | None]]:
    """Run the eight analyses on shared summaries of the orders, stored beside the results by user.

    The orders themselves are read twice, to find each user's first one and to sum
    them by week. The weeks are then summed per user for the analyses of ``PER_USER``.
    If a summary fails, its analyses read what it was to be made from and report for themselves.
    """
    users = trades
    try:
        users = trades = store_by_user(weekly_orders(trades), os.path.join(out_dir, "weekly_orders"))
        users = store_by_user(orders_by_user(trades), os.path.join(out_dir, "orders_by_user"))
    except Exception as exc:
        logging.getLogger(__name__).warning("no summary of the orders: %s", exc)

    def on_users(analysis: Analysis) -> Analysis:
        return lambda _, accounts: analysis(users, accounts)

    steps = [(name, on_users(fn) if name in PER_USER else fn) for name, fn in standard_analyses(since, as_of)]
    return _run_steps(trades, accounts, out_dir, steps)


def sql_analysis(spark: SparkSession, sql: str) -> Analysis:
    """An analysis written in Spark SQL over the tables ``trades`` and ``accounts``.

    The text runs as a subquery that sees the two tables as common table
    expressions, so concurrent analyses do not share session views.
    """

    def run(trades: DataFrame, accounts: DataFrame) -> DataFrame:
        text = live_query(sql).replace("{", "{{").replace("}", "}}")
        tables = "trades AS (SELECT * FROM {trades}), accounts AS (SELECT * FROM {accounts})"
        return spark.sql(f"WITH {tables} SELECT * FROM (\n{text}\n)", trades=trades, accounts=accounts)

    return run


def run_analyses(
    spark: SparkSession,
    trades_path: str,
    accounts_path: str,
    out_dir: str,
    since: dt.datetime = DEFAULT_SINCE,
    as_of: dt.datetime = DEFAULT_AS_OF,
    extra_sql: tuple[tuple[str, str], ...] = (),
) -> DataFrame:
    """Run the eight analyses on stored tables, write each result, report a status per analysis.

    ``extra_sql`` adds (name, SQL text) analyses run after the eight, over the
    views ``trades`` and ``accounts``.  Fails before running anything when
    either input table is missing or empty.
    """
    trades = scan_table(spark, trades_path)
    accounts = scan_table(spark, accounts_path)
    statuses = _run_standard(trades, accounts, out_dir, since, as_of)
    if extra_sql:
        extra = [(name, sql_analysis(spark, sql)) for name, sql in extra_sql]
        statuses += _run_steps(trades, accounts, out_dir, extra)
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


STEP_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def nightly_refresh(
    spark: SparkSession,
    order_lines: DataFrame,
    user_lines: DataFrame,
    out_dir: str,
    since: dt.datetime = DEFAULT_SINCE,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load both export folders into typed tables, then run the eight analyses on them.

    The loaded order and account tables are written under ``out_dir`` and
    replace earlier ones; when a load fails the analyses are reported as
    ``skipped``.
    """
    steps: list[tuple[str, str, int | None, str | None]] = []
    paths = {
        "ingest_orders": os.path.join(out_dir, "trades"),
        "ingest_users": os.path.join(out_dir, "accounts"),
    }
    loaders = {"ingest_orders": (ingest.load_orders, order_lines), "ingest_users": (ingest.load_users, user_lines)}
    loaded = True
    for step, (load, lines) in loaders.items():
        try:
            report = load(lines, paths[step])
            steps.append((step, "ok", report.rows, None))
        except Exception as exc:  # report the failed load and skip the analyses
            loaded = False
            steps.append((step, "failed", None, f"{type(exc).__name__}: {exc}"))
    if loaded:
        trades = spark.read.parquet(paths["ingest_orders"])
        accounts = spark.read.parquet(paths["ingest_users"])
        steps.extend(_run_standard(trades, accounts, os.path.join(out_dir, "results"), since, as_of))
    else:
        steps.extend((name, "skipped", None, None) for name, _ in standard_analyses(since, as_of))
    return spark.createDataFrame(steps, STEP_SCHEMA)
