"""Per-user and per-group rollups of the order table.

Distinct-user counts are computed in two levels: first per (group, user),
which Spark combines map-side so a hot account collapses to one row per
task, then per group, where the distinct count becomes a plain count.  This
replaces the ``Expand`` plan that ``count_distinct`` mixed with other
aggregates produces, and needs no extra pass over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import elapsed_weeks, fee, month_label
from aurum.operators.joins import join_users


def dated(trades: DataFrame) -> DataFrame:
    """Orders with a timestamp; undated rows are left out of time-based analyses."""
    return trades.where(F.col("ordered_at").isNotNull())


def known_users(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull())


MEASURES = ("orders", "grams", "amount", "fees", "price_sum")


def measured(orders: DataFrame) -> DataFrame:
    """Orders with the additive columns of ``MEASURES`` and the time of the ``last_at`` order.

    A row of the order table stands for one order. Rows of :func:`weekly_orders`
    stand for several and have these columns already, so an analysis that sums
    them gives the same result on either table.
    """
    if "orders" in orders.columns:
        return orders
    return orders.withColumns(
        {
            "orders": F.lit(1).cast("long"),
            "grams": F.col("quantity"),
            "fees": fee(),
            "price_sum": F.col("unit_price"),
            "last_at": F.col("ordered_at"),
        }
    )


def order_measures() -> list[Column]:
    """Sums of the columns of ``MEASURES``."""
    return [F.sum(name).alias(name) for name in MEASURES]


def weekly_orders(trades: DataFrame) -> DataFrame:
    """Orders summed per user, order channel, month and week since the user's first order.

    ``ordered_at`` is the first time in the row and ``last_at`` the last. Any
    analysis by user, channel, month or cohort week can start from this table. An
    account has at most a few rows a week in it, however much it trades.
    """
    weeks = F.when(F.col("user_id").isNotNull(), elapsed_weeks("first_at", "ordered_at"))
    keys = ["user_id", "order_channel", month_label("ordered_at").alias("month"), weeks.alias("week")]
    orders = measured(trades).select("user_id", "order_channel", "ordered_at", *MEASURES)
    return (
        join_users(orders, known_users(first_orders(trades)), "left")
        .groupBy(*keys)
        .agg(F.min("ordered_at").alias("ordered_at"), F.max("ordered_at").alias("last_at"), *order_measures())
        .drop("month", "week")
    )


def orders_by_user(weekly: DataFrame) -> DataFrame:
    """Rows of :func:`weekly_orders` summed per user, for analyses that ask for nothing finer.

    A user has one row for the dated orders and one for those without a time,
    which some analyses leave out.
    """
    return (
        weekly.groupBy("user_id", F.isnull("ordered_at").alias("undated"))
        .agg(F.min("ordered_at").alias("ordered_at"), F.max("last_at").alias("last_at"), *order_measures())
        .drop("undated")
    )


def group_with_users(df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate orders per ``keys`` (column names) with an exact distinct-user count.

    Returns the keys plus ``users`` (distinct non-NULL user ids), ``orders``,
    and exact decimal sums ``grams``, ``amount``, ``fees`` and ``price_sum``.
    """
    per_user = measured(df).groupBy(*keys, "user_id").agg(*order_measures())
    return per_user.groupBy(*keys).agg(F.count("user_id").alias("users"), *order_measures())


def first_orders(trades: DataFrame) -> DataFrame:
    """Earliest dated order time per user (NULL user ids form one group)."""
    return dated(trades).groupBy("user_id").agg(F.min("ordered_at").alias("first_at"))


def distinct_orders(trades: DataFrame) -> DataFrame:
    """Distinct order ids per known user, each at its earliest dated time."""
    return (
        known_users(dated(trades))
        .groupBy("user_id", "order_id")
        .agg(F.min("ordered_at").alias("ordered_at"))
    )
