"""Revenue reports: monthly, daily and channel trends, value tiers and concentration.

"Revenue" is gross traded value (``amount``); fee revenue is
Σ(amount × fee_rate).  All sums are exact decimals, rounded half away from
zero at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import (
    fee,
    label_or_unknown,
    mean_of,
    month_label,
    round_half_up,
    safe_ratio,
    tier_label,
)
from aurum.operators.ranking import assign_tiles, global_rank, top_n_per_group
from aurum.operators.rollups import dated, group_with_users, known_users, measured

TILES = 5


def monthly_revenue(trades: DataFrame) -> DataFrame:
    """Traders, orders, grams, value, fees, mean order value and mean price per month."""
    months = dated(trades).withColumn("month", month_label("ordered_at"))
    g = group_with_users(months, ["month"])
    return g.select(
        "month",
        F.col("users").alias("active_traders"),
        F.col("orders").alias("total_orders"),
        round_half_up("grams", 2).alias("total_weight_grams"),
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up("fees", 2).alias("net_fee_revenue"),
        mean_of("amount", "orders", 2).alias("avg_order_value"),
        mean_of("price_sum", "orders", 2).alias("avg_gold_price_per_gram"),
    ).orderBy("month")


def channel_revenue(trades: DataFrame) -> DataFrame:
    """Value, fees and value per trader by the channel each order came from.

    Channel text is compared exactly; NULL and a literal ``Unknown`` merge.
    """
    rows = dated(trades).withColumn("channel", label_or_unknown("order_channel"))
    g = group_with_users(rows, ["channel"])
    return g.select(
        "channel",
        F.col("users").alias("unique_traders"),
        F.col("orders").alias("total_orders"),
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up("fees", 2).alias("net_fee_revenue"),
        mean_of("amount", "orders", 2).alias("avg_order_value"),
        mean_of("amount", "users", 2).alias("revenue_per_user"),
    ).orderBy(F.desc_nulls_last("gross_revenue"), "channel")


def lifetime_value(trades: DataFrame) -> DataFrame:
    """Per user over dated orders (NULL user ids form one user): rows, total and mean value."""
    return measured(dated(trades)).groupBy("user_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("amount").alias("total"),
        F.sum("fees").alias("fees"),
    )


def value_tiers(trades: DataFrame, tiles: int = TILES) -> DataFrame:
    """Pareto view: users in equal tiers by lifetime value, with each tier's revenue share.

    Ranking is by the unrounded total, descending, ties by ``user_id``
    ascending with NULL first; tiles are exact and computed without moving
    all users to one task.
    """
    per_user = lifetime_value(trades)
    tiled = assign_tiles(
        per_user, [F.col("total").desc(), F.col("user_id").asc_nulls_first()], tiles
    )
    tiers = tiled.groupBy("tile").agg(
        F.count("user_id").alias("num_users"),
        F.sum("orders").alias("total_orders"),
        F.sum(F.round("total", 2)).alias("tier_total"),
        F.sum(mean_of("total", "orders", 2)).alias("mean_sum"),
        F.count(F.lit(1)).alias("members"),
    )
    # At most ``tiles`` rows remain, so the grand-total window is tiny.
    grand = F.sum("tier_total").over(Window.partitionBy())
    return (
        tiers.select(
            "tile",
            tier_label("tile").alias("user_tier"),
            F.col("num_users").cast("bigint").alias("num_users"),
            F.col("total_orders").cast("bigint").alias("total_orders"),
            round_half_up("tier_total", 2).alias("total_revenue"),
            round_half_up(safe_ratio(F.col("tier_total") * 100, grand, "decimal(30,2)", "decimal(28,2)"), 2).alias("revenue_share_pct"),
            mean_of("mean_sum", "members", 2).alias("avg_order_value"),
        )
        .orderBy("tile")
        .drop("tile")
    )


def daily_revenue(trades: DataFrame) -> DataFrame:
    """Traders, orders, grams, value and fees per calendar day."""
    days = dated(trades).withColumn("day", F.to_date("ordered_at"))
    g = group_with_users(days, ["day"])
    return g.select(
        "day",
        F.col("users").alias("active_traders"),
        F.col("orders").alias("total_orders"),
        round_half_up("grams", 2).alias("total_weight_grams"),
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up("fees", 2).alias("net_fee_revenue"),
    ).orderBy("day")


def channel_monthly_revenue(trades: DataFrame) -> DataFrame:
    """Value and fee revenue by month and order channel."""
    rows = (
        dated(trades)
        .withColumn("month", month_label("ordered_at"))
        .withColumn("channel", label_or_unknown("order_channel"))
    )
    g = group_with_users(rows, ["month", "channel"])
    return g.select(
        "month",
        "channel",
        F.col("users").alias("unique_traders"),
        F.col("orders").alias("total_orders"),
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up("fees", 2).alias("net_fee_revenue"),
    ).orderBy("month", "channel")


def daily_gold_price(trades: DataFrame) -> DataFrame:
    """Daily open/high/low/close and volume-weighted mean price per gram.

    Zero prices or grams are failed parses and are left out.  Open and close
    are ``min``/``max`` over (time, order id, price) structs, so they
    aggregate partially like any other measure.  The volume-weighted mean is
    exact before it is rounded, except on days worth 10^18 or more, or with an
    order of 10^12 grams or more.
    """
    price, grams = F.col("unit_price").try_cast("decimal(19,6)"), F.col("quantity").try_cast("decimal(18,6)")
    rows = dated(trades).where((F.col("unit_price") > 0) & (F.col("quantity") > 0))
    daily = rows.groupBy(F.to_date("ordered_at").alias("day")).agg(
        F.min(F.struct("ordered_at", "order_id", "unit_price")).alias("_open"),
        F.max(F.struct("ordered_at", "order_id", "unit_price")).alias("_close"),
        F.max("unit_price").alias("high"),
        F.min("unit_price").alias("low"),
        F.when(F.bool_and((price * grams).isNotNull()), F.try_sum(price * grams)).alias("_notional"),
        F.sum(F.col("unit_price").cast("double") * F.col("quantity").cast("double")).alias("_rough"),
        F.sum("quantity").alias("grams"),
        F.count(F.lit(1)).alias("orders"),
    )
    exactly = F.try_divide(F.col("_notional").try_cast("decimal(30,12)"), F.col("grams").try_cast("decimal(24,6)"))
    vwap = F.coalesce(round_half_up(exactly, 4), F.round(F.col("_rough") / F.col("grams").cast("double"), 4))
    return daily.select(
        "day",
        F.col("_open.unit_price").alias("open"),
        "high",
        "low",
        F.col("_close.unit_price").alias("close"),
        vwap.alias("vwap"),
        F.col("grams").cast("decimal(38,6)").alias("grams"),
        "orders",
    ).orderBy("day")


def _monthly_sums(trades: DataFrame) -> DataFrame:
    return (
        dated(trades)
        .groupBy(month_label("ordered_at").alias("month"))
        .agg(F.sum("amount").alias("amount"), F.sum(fee()).alias("fees"))
    )


def revenue_month_over_month(trades: DataFrame) -> DataFrame:
    """Monthly value beside the previous calendar month's and the growth percentage.

    The previous month is found by date arithmetic on the month label, so a
    gap in the calendar gives NULL rather than an earlier month.
    """
    months = _monthly_sums(trades)
    prev = months.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias(
            "month"
        ),
        F.col("amount").alias("prev_amount"),
    )
    joined = months.join(prev, "month", "left")
    growth = safe_ratio((F.col("amount") - F.col("prev_amount")) * 100, "prev_amount")
    return joined.select(
        "month",
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up("prev_amount", 2).alias("prev_gross_revenue"),
        round_half_up(growth, 2).alias("growth_pct"),
    ).orderBy("month")


def revenue_running_total(trades: DataFrame) -> DataFrame:
    """Cumulative value, fees and distinct traders up to each month.

    Cumulative traders count each user once, in the month of their first
    order, and then take a running sum over the month rows (one per month).
    """
    months = _monthly_sums(trades)
    firsts = (
        known_users(dated(trades))
        .groupBy("user_id")
        .agg(F.min("ordered_at").alias("first_at"))
        .groupBy(month_label("first_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = months.join(firsts, "month", "left")
    return joined.select(
        "month",
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up(F.sum("amount").over(w), 2).alias("cumulative_gross"),
        round_half_up(F.sum("fees").over(w), 2).alias("cumulative_fees"),
        F.sum(F.coalesce("new_users", F.lit(0))).over(w).cast("bigint").alias("cumulative_traders"),
    ).orderBy("month")


def fee_rate_breakdown(trades: DataFrame) -> DataFrame:
    """Orders, traders, value and fees per fee rate, with each rate's share of fees."""
    g = group_with_users(dated(trades), ["fee_rate"])
    share = safe_ratio(
        F.col("fees") * 100, F.sum("fees").over(Window.partitionBy()), "decimal(30,14)", "decimal(30,14)"
    )
    return g.select(
        "fee_rate",
        F.col("orders").alias("orders"),
        F.col("users").alias("traders"),
        round_half_up("amount", 2).alias("gross_revenue"),
        round_half_up("fees", 2).alias("net_fee_revenue"),
        round_half_up(share, 2).alias("fee_share_pct"),
    ).orderBy("fee_rate")


def revenue_concentration(trades: DataFrame, top_fraction: int = 5) -> DataFrame:
    """Per month, the share of value from the top fifth of that month's traders.

    Users are ranked within each month by a global range-partitioned rank on
    (month, value desc, user_id), minus the number of users in earlier
    months, so no month's users have to share one task.
    """
    rows = dated(trades).withColumn("month", month_label("ordered_at"))
    per_user = rows.groupBy("month", "user_id").agg(F.sum("amount").alias("amount"))
    totals = per_user.groupBy("month").agg(
        F.sum("amount").alias("month_amount"), F.count("user_id").alias("traders")
    )
    # One row per month: bounded by the calendar.
    starts = totals.select(
        "month",
        "traders",
        F.coalesce(
            F.sum("traders").over(
                Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("before"),
    )
    ranked = global_rank(
        per_user.where(F.col("user_id").isNotNull()),
        [F.col("month").asc(), F.col("amount").desc(), F.col("user_id").asc()],
    ).join(F.broadcast(starts), "month")
    k = F.ceil(F.col("traders") / F.lit(top_fraction))
    top = (
        ranked.where(F.col("rank") - F.col("before") <= k)
        .groupBy("month")
        .agg(F.sum("amount").alias("top_amount"))
    )
    out = totals.join(top, "month", "left")
    share = F.when(
        F.col("traders") > 0, safe_ratio(F.col("top_amount") * 100, "month_amount")
    )
    return out.select(
        "month",
        F.col("traders").cast("bigint").alias("traders"),
        F.ceil(F.col("traders") / F.lit(top_fraction)).cast("bigint").alias("top_traders"),
        round_half_up(share, 2).alias("top_share_pct"),
    ).orderBy("month")


def top_traders_monthly(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` traders with the highest value in each month (a top-k report)."""
    per_user = (
        known_users(dated(trades))
        .groupBy(month_label("ordered_at").alias("month"), "user_id")
        .agg(F.sum("amount").alias("gross"), F.count(F.lit(1)).alias("orders"))
    )
    top = top_n_per_group(
        per_user, ["month"], [F.col("gross").desc(), F.col("user_id").asc()], n, "trader_rank"
    )
    return top.select(
        "month",
        F.col("trader_rank").cast("int").alias("trader_rank"),
        "user_id",
        round_half_up("gross", 2).alias("gross_revenue"),
        "orders",
    ).orderBy("month", "trader_rank")


def hourly_weekday_activity(trades: DataFrame) -> DataFrame:
    """Orders, traders and value by weekday (1 = Monday) and hour of day."""
    rows = (
        dated(trades)
        .withColumn("weekday", (F.weekday("ordered_at") + 1).cast("int"))
        .withColumn("hour", F.hour("ordered_at").cast("int"))
    )
    g = group_with_users(rows, ["weekday", "hour"])
    return g.select(
        "weekday",
        "hour",
        F.col("orders").alias("orders"),
        F.col("users").alias("traders"),
        round_half_up("amount", 2).alias("gross_revenue"),
    ).orderBy("weekday", "hour")
