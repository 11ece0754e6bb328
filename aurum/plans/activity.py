"""Activity analyses: who trades when, who returns and how often.

Nothing here sorts a user's whole order history in one window: gaps and
win-backs are found within each user's day, then between the user's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import (
    elapsed_days,
    exact,
    fee,
    frequency_band,
    month_label,
    round_half_up,
    safe_ratio,
)
from aurum.operators.rollups import dated, distinct_orders, known_users

REACTIVATION_GAP_DAYS = 90
ROLLING_DAYS = 30


def user_order_rollup(trades: DataFrame) -> DataFrame:
    """Per user (NULL user ids as one row): counts, first/last order, exact value, fees, grams."""
    is_dated = F.col("ordered_at").isNotNull()
    per_order = trades.groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ordered_at").alias("dated_rows"),
        F.min("ordered_at").alias("first_at"),
        F.max("ordered_at").alias("last_at"),
        F.sum(F.when(is_dated, F.col("amount"))).alias("amount"),
        F.sum(F.when(is_dated, fee())).alias("fees"),
        F.sum(F.when(is_dated, F.col("quantity"))).alias("grams"),
    )
    per_user = per_order.groupBy("user_id").agg(
        F.sum("rows").alias("orders"),
        F.sum("dated_rows").alias("dated_orders"),
        F.count("order_id").alias("distinct_orders"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        F.sum("amount").alias("amount"),
        F.sum("fees").alias("fees"),
        F.sum("grams").alias("grams"),
    )
    return per_user.select(
        "user_id",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("dated_orders").cast("bigint").alias("dated_orders"),
        F.col("distinct_orders").cast("bigint").alias("distinct_orders"),
        "first_order_at",
        "last_order_at",
        F.col("amount").cast("double").alias("total_amount"),
        F.col("fees").cast("double").alias("total_fees"),
        F.col("grams").cast("double").alias("total_grams"),
        safe_ratio("amount", "dated_orders", den_type="decimal(20,0)").cast("double").alias("avg_amount"),
    )


def _user_months(trades: DataFrame) -> DataFrame:
    """Per known user and month: orders, value, fees, grams and whether it is the first month."""
    per = (
        known_users(dated(trades))
        .groupBy("user_id", month_label("ordered_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").alias("amount"),
            F.sum(fee()).alias("fees"),
            F.sum("quantity").alias("grams"),
        )
    )
    # A user has at most one row per calendar month, so this window stays small per key.
    first = F.min("month").over(Window.partitionBy("user_id"))
    return per.withColumn("is_first_month", F.col("month") == first)


def user_monthly_activity(trades: DataFrame) -> DataFrame:
    """User-by-month orders, value, fees and grams, marking each trader's first month."""
    return _user_months(trades).select(
        "user_id",
        "month",
        "orders",
        F.col("amount").cast("double").alias("amount"),
        F.col("fees").cast("double").alias("fees"),
        F.col("grams").cast("double").alias("grams"),
        "is_first_month",
    )


def new_vs_returning_traders(trades: DataFrame) -> DataFrame:
    """Per month, first-time traders against returning traders and the value of each group."""
    um = _user_months(trades)
    g = um.groupBy("month").agg(
        F.count(F.lit(1)).alias("traders"),
        F.count(F.when(F.col("is_first_month"), 1)).alias("new_traders"),
        F.sum(F.when(F.col("is_first_month"), F.col("amount"))).alias("new_amount"),
        F.sum(F.when(~F.col("is_first_month"), F.col("amount"))).alias("old_amount"),
    )
    zero = F.lit(0).cast("decimal(34,6)")
    return g.select(
        "month",
        "traders",
        "new_traders",
        (F.col("traders") - F.col("new_traders")).alias("returning_traders"),
        round_half_up(F.coalesce("new_amount", zero), 2).alias("new_revenue"),
        round_half_up(F.coalesce("old_amount", zero), 2).alias("returning_revenue"),
    ).orderBy("month")


def reactivated_traders(trades: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Per month, traders whose order came more than ``gap_days`` after their previous one.

    Such an order is the user's first of its day (for gaps of a day or more),
    so only each user's days are compared: a user has at most one row per day.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    rows = known_users(dated(trades)).withColumn("day", F.to_date("ordered_at"))
    instants = rows.groupBy("user_id", "day", "ordered_at").agg(F.count(F.lit(1)).alias("rows"))
    days = instants.groupBy("user_id", "day").agg(
        F.min_by("rows", "ordered_at").alias("rows"),
        F.min("ordered_at").alias("ordered_at"),
        F.max("ordered_at").alias("last_at"),
    )
    previous = F.lag("last_at").over(Window.partitionBy("user_id").orderBy("day"))
    back = (
        days.withColumn("previous_at", previous)
        .where(elapsed_days("previous_at", "ordered_at") > F.lit(gap_days))
        .withColumn("month", month_label("ordered_at"))
    )
    g = (
        back.groupBy("month", "user_id")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("month")
        .agg(F.count("user_id").alias("reactivated_users"), F.sum("rows").alias("reactivation_orders"))
    )
    return g.select(
        "month",
        "reactivated_users",
        F.col("reactivation_orders").cast("bigint").alias("reactivation_orders"),
    ).orderBy("month")


def rolling_active_traders(trades: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """For each trading day: distinct traders that day and in the trailing ``days`` days.

    Each active user-day covers the ``days`` days starting on it.  Per user,
    overlapping coverage is merged into intervals (a user has at most one
    row per day, so the per-user window is calendar-bounded); the intervals
    become +1/−1 events whose running sum over the calendar is the count of
    active users.
    """
    rows = dated(trades).withColumn("day", F.to_date("ordered_at"))
    daily = rows.groupBy("day").agg(F.count(F.lit(1)).alias("orders"))
    user_days = known_users(rows).select("user_id", "day").distinct()
    daily_users = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("daily_traders"))

    w_user = Window.partitionBy("user_id").orderBy("day")
    starts = user_days.withColumn(
        "new_run",
        F.coalesce(F.datediff("day", F.lag("day").over(w_user)) >= days, F.lit(True)).cast("int"),
    ).withColumn("run", F.sum("new_run").over(w_user.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("user_id", "run").agg(
        F.min("day").alias("start"), F.max("day").alias("last")
    )
    events = (
        runs.select(F.col("start").alias("day"), F.lit(1).alias("delta"))
        .unionByName(runs.select(F.date_add("last", days).alias("day"), F.lit(-1).alias("delta")))
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
    )
    # One row per calendar day: the running sums below run over a calendar-sized table.
    calendar = daily.select("day", "orders").join(events, "day", "full").join(daily_users, "day", "left")
    day_no = F.datediff("day", F.lit("1970-01-01"))
    w_all = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    w_range = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    out = calendar.select(
        "day",
        "orders",
        F.coalesce("daily_traders", F.lit(0)).alias("daily_traders"),
        F.sum(F.coalesce("delta", F.lit(0))).over(w_all).alias("active_30d"),
        F.sum(F.coalesce("orders", F.lit(0))).over(w_range).alias("orders_30d"),
    )
    return (
        out.where(F.col("orders").isNotNull())
        .select(
            "day",
            F.col("daily_traders").cast("bigint").alias("daily_traders"),
            F.col("active_30d").cast("bigint").alias("active_30d"),
            F.col("orders_30d").cast("bigint").alias("orders_30d"),
        )
        .orderBy("day")
    )


def inter_order_gaps(trades: DataFrame) -> DataFrame:
    """Typical days between consecutive distinct orders, per frequency segment.

    A user's gaps add up to the time from the first order to the last.  The
    largest gap lies either within a day or between two days with orders, so
    windows hold one user's orders of one day, or one row for each day.
    """
    orders = distinct_orders(trades).withColumn("day", F.to_date("ordered_at"))
    before = F.lag("ordered_at").over(Window.partitionBy("user_id", "day").orderBy("ordered_at"))
    days = (
        orders.withColumn("gap", elapsed_days(before, "ordered_at"))
        .groupBy("user_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ordered_at").alias("first_at"),
            F.max("ordered_at").alias("last_at"),
            F.max("gap").alias("gap"),
        )
    )
    day_before = F.lag("last_at").over(Window.partitionBy("user_id").orderBy("day"))
    per_user = (
        days.withColumn("gap", F.greatest("gap", elapsed_days(day_before, "first_at")))
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("n") - 1).alias("gaps"),
            elapsed_days(F.min("first_at"), F.max("last_at")).alias("gap_sum"),
            F.max("gap").alias("gap_max"),
        )
    )
    g = (
        per_user.where(F.col("n") >= 2)
        .withColumn("frequency_segment", frequency_band("n"))
        .groupBy("frequency_segment")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("gaps").alias("gaps"),
            F.sum("gap_sum").alias("gap_sum"),
            F.max("gap_max").alias("gap_max"),
        )
    )
    return g.select(
        "frequency_segment",
        "users",
        F.col("gaps").cast("bigint").alias("gaps"),
        round_half_up(F.try_divide("gap_sum", exact("gaps")), 1).alias("avg_gap_days"),
        round_half_up("gap_max", 1).alias("max_gap_days"),
    ).orderBy("frequency_segment")
