"""How registered users start to trade, and which marketing channels deserve the credit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import MICROS_PER_DAY, elapsed_micros, fee, label_or_unknown
from aurum.operators.dedup import current_accounts
from aurum.operators.rollups import dated, first_orders, known_users

DEFAULT_END = dt.datetime(2026, 1, 1)


def activation_curve(accounts: DataFrame, trades: DataFrame, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Share of each signup channel's users with a first order within each number of days.

    Users who registered shortly before ``end`` have had less time to order.
    Counting them as lost would pull the curve down, so each counts only for the
    days they were watched (the Kaplan-Meier estimate). One row for each channel
    and day on which a user was activated: ``at_risk`` users reached that day
    without an order before it, and ``activated`` of them ordered on it.
    """
    ordered = first_orders(known_users(trades).where(F.col("ordered_at") < F.lit(end)))
    users = (
        current_accounts(accounts)
        .where(F.col("registered_at") < F.lit(end))
        .select("user_id", "registered_at", label_or_unknown("signup_channel").alias("channel"))
        .join(ordered, "user_id", "left")
    )
    waited = F.greatest(elapsed_micros("registered_at", F.coalesce("first_at", F.lit(end))), F.lit(0))
    days = users.groupBy("channel", F.floor(waited / MICROS_PER_DAY).cast("int").alias("day")).agg(
        F.count("*").alias("users"), F.count("first_at").alias("activated")
    )
    # One row for each channel and day from here on.
    by_day = Window.partitionBy("channel").orderBy("day")
    later = by_day.rowsBetween(0, Window.unboundedFollowing)
    sofar = by_day.rowsBetween(Window.unboundedPreceding, 0)
    waiting = 1 - F.col("activated") / F.col("at_risk")
    return (
        days.withColumn("at_risk", F.sum("users").over(later))
        .where("activated > 0")
        .select("channel", "day", "at_risk", "activated", (1 - F.product(waiting).over(sofar)).alias("activated_share"))
        .orderBy("channel", "day")
    )


BLANKS = " \t\r\n"
NO_CHANNEL = "unknown"


def touchpoint_attribution(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Traded value and fees credited to every channel on the users' way to the app.

    A user's path is the channels of their earlier visits, oldest first, and then
    that of the registration. The value of their dated orders goes to the first
    channel, to the last, or in equal shares to all entries. Every way of
    counting adds up to the same total. Channels are compared without case and
    surrounding blanks; a path without any known channel is ``unknown``.
    """
    spent = known_users(dated(trades)).groupBy("user_id").agg(F.sum("amount").alias("revenue"), F.sum(fee()).alias("fees"))
    entries = F.concat(
        F.coalesce(F.split("prior_channels", ","), F.array().cast("array<string>")), F.array("signup_channel")
    )
    named = F.filter(
        F.transform(entries, lambda x: F.lower(F.btrim(x, F.lit(BLANKS)))),
        lambda x: x.isNotNull() & ~x.isin("", NO_CHANNEL),
    )
    paths = current_accounts(accounts).select("user_id", F.when(F.size(named) > 0, named).otherwise(F.array(F.lit(NO_CHANNEL))).alias("path"))
    visits = paths.join(spent, "user_id", "left").select(
        "revenue", "fees", "path", F.size("path").alias("length"), F.posexplode("path").alias("place", "channel")
    )
    new = F.array_position("path", F.col("channel")) == F.col("place") + 1  # later visits by the same channel count no user

    def credit(value):
        return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))

    return (
        visits.groupBy("channel")
        .agg(
            F.count_if(new).alias("users"),
            F.count_if(new & F.col("revenue").isNotNull()).alias("traders"),
            credit(F.when(F.col("place") == 0, F.col("revenue"))).alias("first_touch_revenue"),
            credit(F.when(F.col("place") == F.col("length") - 1, F.col("revenue"))).alias("last_touch_revenue"),
            credit(F.col("revenue").cast("double") / F.col("length")).alias("linear_revenue"),
            credit(F.col("fees").cast("double") / F.col("length")).alias("linear_fees"),
        )
        .orderBy(F.desc("linear_revenue"), "channel")
    )
