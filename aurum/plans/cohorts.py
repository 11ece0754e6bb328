"""First-order cohorts: weekly and monthly retention, value curves and grids.

A user's cohort is fixed by their earliest dated order.  The per-user first
order is a partial aggregate (tiny even for a hot account) that is stored
before the orders are joined to it (see :func:`~aurum.operators.joins.join_users`).
Cohort sizes are one row per cohort label and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import (
    count_ratio,
    elapsed_weeks,
    label_or_unknown,
    mean_of,
    month_label,
    round_half_up,
    week_label,
)
from aurum.operators.dedup import current_accounts
from aurum.operators.joins import join_users
from aurum.operators.rollups import MEASURES, dated, first_orders, group_with_users, known_users, measured

DEFAULT_SINCE = dt.datetime(2025, 1, 1)
NO_ACCOUNT = "No account"


def cohort_members(trades: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Users whose first dated order is at or after ``since``, with their week label.

    The filter sits above the per-user minimum: customers who ordered before
    ``since`` belong to no cohort, rather than joining a later one.  NULL user
    ids form one pseudo-member.
    """
    return (
        first_orders(trades)
        .where(F.col("first_at") >= F.lit(since))
        .withColumn("cohort_week", week_label("first_at"))
    )


def cohort_orders(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Each dated order of a known cohort member, with its whole-week offset."""
    orders = measured(known_users(dated(trades))).select("user_id", "ordered_at", *MEASURES)
    return (
        join_users(orders, known_users(members))
        .where(F.col("ordered_at") >= F.col("first_at"))
        .withColumn("week_offset", elapsed_weeks("first_at", "ordered_at"))
    )


def cohort_retention(trades: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Retention and value by weekly first-order cohort and weeks elapsed.

    One row per (cohort_week, week_offset) holding orders.  Orders with a
    NULL user form a pseudo-member that no user count includes; its cohort
    gets one row with a NULL offset, zero counts and NULL sums.

    Every member's first order falls in week 0, so a cohort's size is the
    retained-user count of its week-0 cell: the per-user first orders are
    aggregated once (for the join), not again for the sizes.  The NULL-user
    group's first order comes from an aggregate over NULL-user rows only.
    """
    members = known_users(cohort_members(trades, since))
    cells = group_with_users(cohort_orders(trades, members), ["cohort_week", "week_offset"]).withColumnRenamed(
        "users", "retained_users"
    ).withColumnRenamed("orders", "total_orders")
    null_first = (
        dated(trades)
        .where(F.col("user_id").isNull())
        .agg(F.min("ordered_at").alias("first_at"))
        .where(F.col("first_at") >= F.lit(since))
    )
    pseudo = null_first.select(
        week_label("first_at").alias("cohort_week"),
        F.lit(None).cast("bigint").alias("week_offset"),
        F.lit(0).cast("bigint").alias("retained_users"),
        F.lit(0).cast("bigint").alias("total_orders"),
        F.lit(None).cast("decimal(34,6)").alias("grams"),
        F.lit(None).cast("decimal(34,6)").alias("amount"),
        F.lit(None).cast("decimal(38,14)").alias("fees"),
        F.lit(None).cast("decimal(34,6)").alias("price_sum"),
    )
    # Rows are (cohort week × offset) cells, bounded by the calendar, so the
    # per-cohort window below partitions a small table.
    rows = cells.select(*pseudo.columns).unionByName(pseudo)
    size = F.coalesce(
        F.max(F.when(F.col("week_offset") == 0, F.col("retained_users"))).over(
            Window.partitionBy("cohort_week")
        ),
        F.lit(0),
    )
    rows = rows.withColumn("cohort_size", size)
    return rows.select(
        "cohort_week",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("week_offset").cast("bigint").alias("week_offset"),
        F.col("retained_users").cast("bigint").alias("retained_users"),
        count_ratio("retained_users", "cohort_size", 4).alias("retention_rate"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_half_up("grams", 2).alias("total_weight_grams"),
        round_half_up("amount", 2).alias("total_revenue"),
        round_half_up("fees", 2).alias("net_fee_revenue"),
        mean_of("price_sum", "total_orders", 2).alias("avg_gold_price"),
    ).orderBy(F.asc_nulls_first("cohort_week"), F.asc_nulls_first("week_offset"))


GRID_WEEKS = 12


def retention_grid(retention: DataFrame, weeks: int = GRID_WEEKS) -> DataFrame:
    """Cohorts as rows and week offsets 0..``weeks`` as columns of retention rates.

    ``retention`` is the result of :func:`cohort_retention`.  One aggregate
    per cohort picks each offset's rate (a cohort has one row per offset) and
    the size, so the retention rows are read once and need no join.
    """
    offsets = list(range(weeks + 1))
    rate_at = [
        F.max(F.when(F.col("week_offset") == k, F.col("retention_rate"))).cast("double").alias(f"w{k:02d}")
        for k in offsets
    ]
    return (
        retention.groupBy("cohort_week")
        .agg(F.max("cohort_size").alias("cohort_size"), *rate_at)
        .orderBy("cohort_week")
    )


def monthly_cohort_retention(trades: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Calendar-month first-order cohorts by whole calendar months elapsed.

    Every member's first order falls in month 0, so a cohort's size is the
    retained-user count of its month-0 cell, taken by a window over the
    (cohort × offset) cells rather than a second read of the per-user table.
    """
    members = (
        known_users(first_orders(trades))
        .where(F.col("first_at") >= F.lit(since))
        .withColumn("cohort_month", month_label("first_at"))
    )
    # One row per user and month before the join, so an account with many orders is no hot key.
    months = (
        known_users(dated(trades))
        .groupBy("user_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    )
    joined = months.join(members, "user_id").withColumn(
        "month_offset",
        ((F.year("month") - F.year("first_at")) * 12 + F.month("month") - F.month("first_at")).cast("int"),
    )
    cells = (
        joined.groupBy("cohort_month", "month_offset")
        .agg(
            F.count("user_id").alias("retained_users"),
            F.sum("orders").alias("total_orders"),
            F.sum("amount").alias("amount"),
        )
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("retained_users"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "month_offset",
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            F.col("retained_users").cast("bigint").alias("retained_users"),
            count_ratio("retained_users", "cohort_size", 4).alias("retention_rate"),
            F.col("total_orders").cast("bigint").alias("total_orders"),
            round_half_up("amount", 2).alias("total_revenue"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def cohort_cumulative_revenue(trades: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Cumulative value and fees per cohort by week since first order, gaps filled.

    Every offset from 0 to the cohort's largest is present.  The dense grid
    has one row per (cohort, week), bounded by the calendar, and the running
    sums are windows partitioned by cohort over that small grid.
    """
    members = known_users(cohort_members(trades, since))
    sizes = members.groupBy("cohort_week").agg(F.count("user_id").alias("cohort_size"))
    weekly = (
        cohort_orders(trades, members)
        .groupBy("cohort_week", "week_offset")
        .agg(F.sum("amount").alias("amount"), F.sum("fees").alias("fees"))
    )
    span = weekly.groupBy("cohort_week").agg(F.max("week_offset").alias("last_offset"))
    grid = span.select(
        "cohort_week", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("last_offset"))).alias("week_offset")
    )
    w = Window.partitionBy("cohort_week").orderBy("week_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = grid.join(weekly, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        "week_offset",
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(34,6)"))).over(w).alias("cum_amount"),
        F.sum(F.coalesce("fees", F.lit(0).cast("decimal(38,14)"))).over(w).alias("cum_fees"),
    )
    return (
        filled.join(F.broadcast(sizes), "cohort_week")
        .select(
            "cohort_week",
            F.col("week_offset").cast("bigint").alias("week_offset"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            round_half_up("cum_amount", 2).alias("cumulative_revenue"),
            round_half_up("cum_fees", 2).alias("cumulative_fees"),
            mean_of("cum_amount", "cohort_size", 2).alias("revenue_per_user"),
        )
        .orderBy("cohort_week", "week_offset")
    )


def channel_cohort_retention(
    trades: DataFrame, accounts: DataFrame, since: dt.datetime = DEFAULT_SINCE
) -> DataFrame:
    """Weekly cohort retention split by each trader's signup channel.

    The channel comes from the user's current account row; users without one
    are labelled ``No account``.  A user has one channel, so each cohort
    member sits in exactly one (channel, cohort) group.
    """
    channels = current_accounts(accounts).select(
        "user_id", label_or_unknown("signup_channel").alias("channel")
    )
    members = (
        known_users(cohort_members(trades, since))
        .join(channels, "user_id", "left")
        .withColumn("channel", F.coalesce("channel", F.lit(NO_ACCOUNT)))
    )
    cells = (
        cohort_orders(trades, members)
        .groupBy("channel", "cohort_week", "week_offset", "user_id")
        .agg(F.sum("orders").alias("orders"))
        .groupBy("channel", "cohort_week", "week_offset")
        .agg(F.count("user_id").alias("retained_users"), F.sum("orders").alias("total_orders"))
    )
    # Every member's first order is in week 0, so the week-0 cell holds the
    # cohort's size; the window runs over (channel × cohort × offset) cells.
    size = F.max(F.when(F.col("week_offset") == 0, F.col("retained_users"))).over(
        Window.partitionBy("channel", "cohort_week")
    )
    return (
        cells.withColumn("cohort_size", size)
        .select(
            "channel",
            "cohort_week",
            F.col("week_offset").cast("bigint").alias("week_offset"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            F.col("retained_users").cast("bigint").alias("retained_users"),
            count_ratio("retained_users", "cohort_size", 4).alias("retention_rate"),
            F.col("total_orders").cast("bigint").alias("total_orders"),
        )
        .orderBy("channel", "cohort_week", "week_offset")
    )
