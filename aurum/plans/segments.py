"""User segments: recency/frequency matrix, verification and demographic views, scores.

Per-user features are partial aggregates over the order table; segment
measures are a second aggregate over those per-user rows, so every mean is
taken over users (or account rows) as the definitions require.  Means are
exact decimal sums divided by counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import (
    count_ratio,
    elapsed_days,
    exact,
    frequency_band,
    label_or_unknown,
    mean_of,
    recency_band,
    round_half_up,
    safe_ratio,
    tier_label,
    verification_label,
)
from aurum.operators.dedup import current_accounts
from aurum.operators.ranking import assign_tiles
from aurum.operators.rollups import dated, known_users, measured

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)
NO_ACCOUNT = "No account"
NONE_LABEL = "None"


def rfm_features(trades: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per user over dated orders (NULL user ids form one user).

    ``frequency`` rows; ``monetary`` r2(Σamount); ``aov`` r2(mean amount);
    ``recency`` r0(days from last order to ``as_of``); ``span`` r0(days from
    first to last order); plus the frequency and recency labels.
    """
    per_user = measured(dated(trades)).groupBy("user_id").agg(
        F.sum("orders").alias("frequency"),
        F.sum("amount").alias("total"),
        F.min("ordered_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return per_user.select(
        "user_id",
        "frequency",
        "first_at",
        "last_at",
        F.round("total", 2).alias("monetary"),
        mean_of("total", "frequency", 2).alias("aov"),
        F.round(elapsed_days("last_at", F.lit(as_of)), 0).alias("recency"),
        F.round(elapsed_days("first_at", "last_at"), 0).alias("span"),
    ).select(
        "*",
        frequency_band("frequency").alias("frequency_segment"),
        recency_band("recency").alias("recency_segment"),
    )


def rfm_segments(trades: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Occupied recency × frequency cells with mean orders, value, recency and span."""
    users = rfm_features(trades, as_of)
    cells = users.groupBy("frequency_segment", "recency_segment").agg(
        F.count("user_id").alias("num_users"),
        F.count(F.lit(1)).alias("members"),
        F.sum(exact("frequency")).alias("f_sum"),
        F.sum("monetary").alias("m_sum"),
        F.sum("aov").alias("aov_sum"),
        F.sum("recency").alias("r_sum"),
        F.sum("span").alias("s_sum"),
    )
    return cells.select(
        "frequency_segment",
        "recency_segment",
        "num_users",
        mean_of("f_sum", "members", 1).alias("avg_orders"),
        mean_of("m_sum", "members", 2).alias("avg_lifetime_value"),
        mean_of("aov_sum", "members", 2).alias("avg_order_value"),
        mean_of("r_sum", "members", 0).alias("avg_recency_days"),
        mean_of("s_sum", "members", 0).alias("avg_active_span_days"),
    ).orderBy(F.desc_nulls_last("avg_lifetime_value"), "frequency_segment", "recency_segment")


def user_rfm_labels(trades: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per known trader: recency, frequency, monetary values and segment labels."""
    users = rfm_features(known_users(trades), as_of)
    return users.select(
        "user_id",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        F.col("aov").cast("double").alias("avg_order_value"),
        F.col("recency").cast("double").alias("recency_days"),
        F.col("span").cast("double").alias("active_span_days"),
        "frequency_segment",
        "recency_segment",
    )


def _profile_sums(weight: F.Column) -> list[F.Column]:
    """Weighted sums and weights of the stored profile measures, NULLs skipped."""
    out = []
    for name in ("profile_orders", "deposits", "withdrawals"):
        present = F.col(name).isNotNull()
        value = exact(F.col(name)) if name == "profile_orders" else F.col(name)
        out.append(F.sum(F.when(present, value * weight)).alias(f"{name}_wsum"))
        out.append(F.sum(F.when(present, weight)).alias(f"{name}_w"))
    return out


def _verification_view(accounts: DataFrame, trades: DataFrame, weighted: bool) -> DataFrame:
    order_rows = (
        measured(known_users(trades)).groupBy("user_id").agg(F.sum("orders").alias("order_rows"))
    )
    rows = (
        accounts.select("user_id", "kyc_level", "profile_orders", "deposits", "withdrawals")
        .join(order_rows, "user_id", "left")
        .withColumn("verification_group", verification_label("kyc_level"))
    )
    weight = exact(F.coalesce("order_rows", F.lit(1))) if weighted else exact(F.lit(1))
    per_user = rows.groupBy("verification_group", "user_id").agg(
        F.max(F.col("order_rows").isNotNull()).alias("trades"), *_profile_sums(weight)
    )
    sums = [
        F.sum(f"{n}_{s}").alias(f"{n}_{s}")
        for n in ("profile_orders", "deposits", "withdrawals")
        for s in ("wsum", "w")
    ]
    g = per_user.groupBy("verification_group").agg(
        F.count("user_id").alias("total_users"),
        F.count(F.when(F.col("trades"), F.col("user_id"))).alias("trading_users"),
        *sums,
    )
    return g.select(
        "verification_group",
        "total_users",
        "trading_users",
        count_ratio("trading_users", "total_users", 4).alias("activation_rate"),
        round_half_up(safe_ratio("profile_orders_wsum", "profile_orders_w", den_type="decimal(20,0)"), 1).alias(
            "avg_lifetime_orders"
        ),
        round_half_up(safe_ratio("deposits_wsum", "deposits_w", den_type="decimal(20,0)"), 2).alias("avg_total_deposit"),
        round_half_up(safe_ratio("withdrawals_wsum", "withdrawals_w", den_type="decimal(20,0)"), 2).alias(
            "avg_total_withdraw"
        ),
    ).orderBy(F.desc_nulls_last("avg_total_deposit"), "verification_group")


def verification_comparison(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Verified against unverified users: trading share and profile averages.

    Averages run over account rows joined to all order rows, so an account
    with k ≥ 1 orders weighs k.  Orders are first counted per user and the
    count is used as the weight, which gives the joined result without
    building the one-to-many join.
    """
    return _verification_view(accounts, trades, weighted=True)


def verification_comparison_by_user(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """As :func:`verification_comparison`, with each account row weighed once."""
    return _verification_view(accounts, trades, weighted=False)


def demographic_breakdown(accounts: DataFrame) -> DataFrame:
    """Users, mean stored order count, mean deposit and verified users by gender and channel."""
    rows = accounts.select(
        label_or_unknown("gender").alias("gender"),
        label_or_unknown("signup_channel").alias("acquisition_source"),
        "user_id",
        "profile_orders",
        "deposits",
        (F.col("kyc_level") >= 1).alias("verified"),
    )
    per_user = rows.groupBy("gender", "acquisition_source", "user_id").agg(
        F.sum(exact("profile_orders")).alias("po_sum"),
        F.count("profile_orders").alias("po_n"),
        F.sum("deposits").alias("dep_sum"),
        F.count("deposits").alias("dep_n"),
        F.max("verified").alias("verified"),
    )
    g = per_user.groupBy("gender", "acquisition_source").agg(
        F.count("user_id").alias("total_users"),
        F.sum("po_sum").alias("po_sum"),
        F.sum("po_n").alias("po_n"),
        F.sum("dep_sum").alias("dep_sum"),
        F.sum("dep_n").alias("dep_n"),
        F.count(F.when(F.col("verified"), F.col("user_id"))).alias("verified_users"),
    )
    return g.select(
        "gender",
        "acquisition_source",
        "total_users",
        mean_of("po_sum", "po_n", 1).alias("avg_orders"),
        mean_of("dep_sum", "dep_n", 2).alias("avg_deposit"),
        "verified_users",
    ).orderBy(F.desc("total_users"), "gender", "acquisition_source")


def rfm_quintile_scores(trades: DataFrame, tiles: int = 5) -> DataFrame:
    """1-to-5 recency, frequency and monetary scores from equal-sized rank groups."""
    per_user = (
        known_users(dated(trades))
        .groupBy("user_id")
        .agg(
            F.max("ordered_at").alias("last_order_at"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("amount").alias("monetary"),
        )
    )
    uid = F.col("user_id").asc()
    r = assign_tiles(per_user, [F.col("last_order_at").desc(), uid], tiles, "r_tile")
    f = assign_tiles(r, [F.col("frequency").desc(), uid], tiles, "f_tile")
    m = assign_tiles(f, [F.col("monetary").desc(), uid], tiles, "m_tile")
    def score(tile: str) -> F.Column:
        return (F.lit(tiles + 1) - F.col(tile)).cast("int")

    return m.select(
        "user_id",
        "last_order_at",
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        score("r_tile").alias("r_score"),
        score("f_tile").alias("f_score"),
        score("m_tile").alias("m_score"),
    ).withColumn("rfm_cell", F.concat_ws("", "r_score", "f_score", "m_score"))


def segment_transitions(
    trades: DataFrame,
    start: dt.datetime = dt.datetime(2025, 7, 1),
    end: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """How traders moved between frequency and recency segments from ``start`` to ``end``.

    A user's state at an instant uses only orders strictly before it; both
    states come from one aggregate with conditional measures.
    """
    rows = known_users(dated(trades)).where(F.col("ordered_at") < F.lit(end))
    before_start = F.col("ordered_at") < F.lit(start)
    per_user = rows.groupBy("user_id").agg(
        F.count(F.when(before_start, 1)).alias("n1"),
        F.max(F.when(before_start, F.col("ordered_at"))).alias("last1"),
        F.count(F.lit(1)).alias("n2"),
        F.max("ordered_at").alias("last2"),
    )

    def state(n: str, last: str, t: dt.datetime) -> tuple[F.Column, F.Column]:
        recency = F.round(elapsed_days(last, F.lit(t)), 0)
        has = F.col(n) > 0
        return (
            F.when(has, frequency_band(n)).otherwise(NONE_LABEL),
            F.when(has, recency_band(recency)).otherwise(NONE_LABEL),
        )

    f1, r1 = state("n1", "last1", start)
    f2, r2 = state("n2", "last2", end)
    return (
        per_user.select(
            f1.alias("from_frequency"),
            r1.alias("from_recency"),
            f2.alias("to_frequency"),
            r2.alias("to_recency"),
            "user_id",
        )
        .groupBy("from_frequency", "from_recency", "to_frequency", "to_recency")
        .agg(F.count("user_id").alias("users"))
        .orderBy(F.desc("users"), "from_frequency", "from_recency", "to_frequency", "to_recency")
    )


def account_channels(accounts: DataFrame) -> DataFrame:
    """Signup channel label of each user's current account row."""
    return current_accounts(accounts).select(
        "user_id", label_or_unknown("signup_channel").alias("channel")
    )


def tier_channel_mix(trades: DataFrame, accounts: DataFrame, tiles: int = 5) -> DataFrame:
    """Signup-channel mix of each lifetime-value tier of known traders."""
    per_user = (
        known_users(dated(trades)).groupBy("user_id").agg(F.sum("amount").alias("total"))
    )
    tiled = assign_tiles(per_user, [F.col("total").desc(), F.col("user_id").asc()], tiles)
    with_channel = tiled.join(account_channels(accounts), "user_id", "left").withColumn(
        "channel", F.coalesce("channel", F.lit(NO_ACCOUNT))
    )
    cells = with_channel.groupBy("tile", "channel").agg(
        F.count(F.lit(1)).alias("users"), F.sum("total").alias("total")
    )
    # At most tiles × channels rows: a window per tier is small.
    tier_users = F.sum("users").over(Window.partitionBy("tile"))
    return (
        cells.select(
            "tile",
            tier_label("tile").alias("user_tier"),
            "channel",
            "users",
            round_half_up("total", 2).alias("total_revenue"),
            count_ratio(F.col("users") * 100, tier_users, 2).alias("tier_share_pct"),
        )
        .orderBy("tile", F.desc("users"), "channel")
        .drop("tile")
    )


def deposit_withdrawal_summary(accounts: DataFrame) -> DataFrame:
    """Money in and out by account type and verification level over current accounts."""
    cur = current_accounts(accounts).withColumn(
        "account_type", label_or_unknown("account_type")
    )
    g = cur.groupBy("account_type", "kyc_level").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("deposits").alias("dep"),
        F.sum("withdrawals").alias("wd"),
        F.sum("asset_withdrawals").alias("awd"),
        F.count("deposits").alias("dep_n"),
    )
    zero = F.lit(0).cast("decimal(34,6)")
    return g.select(
        "account_type",
        "kyc_level",
        "users",
        round_half_up("dep", 2).alias("total_deposits"),
        round_half_up("wd", 2).alias("total_withdrawals"),
        round_half_up("awd", 2).alias("total_asset_withdrawals"),
        round_half_up(F.coalesce("dep", zero) - F.coalesce("wd", zero), 2).alias("net_deposits"),
        mean_of("dep", "dep_n", 2).alias("avg_deposit"),
    ).orderBy("account_type", F.asc_nulls_first("kyc_level"))


def verification_trading_comparison(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Verified against unverified users measured on their dated orders."""
    cur = current_accounts(accounts).select(
        "user_id", verification_label("kyc_level").alias("verification_group")
    )
    per_user = (
        known_users(dated(trades))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    )
    rows = cur.join(per_user, "user_id", "left")
    g = rows.groupBy("verification_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("orders").alias("traders"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.sum("amount").alias("amount"),
    )
    return g.select(
        "verification_group",
        "users",
        "traders",
        F.col("orders").cast("bigint").alias("orders"),
        round_half_up("amount", 2).alias("gross_revenue"),
        count_ratio("orders", "traders", 2).alias("orders_per_trader"),
        mean_of("amount", "traders", 2).alias("revenue_per_trader"),
    ).orderBy("verification_group")


def customer_profile(
    accounts: DataFrame, trades: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One wide row per account: current profile, order totals and segment labels."""
    cur = current_accounts(accounts)
    per_user = (
        known_users(dated(trades))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
            F.sum("amount").alias("amount"),
        )
    )
    rows = cur.join(per_user, "user_id", "left")
    has_orders = F.col("orders").isNotNull()
    recency = F.round(elapsed_days("last_order_at", F.lit(as_of)), 0)
    return rows.select(
        "user_id",
        "registered_at",
        "signup_channel",
        "kyc_level",
        verification_label("kyc_level").alias("verification_group"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_order_at",
        "last_order_at",
        round_half_up("amount", 2).alias("total_amount"),
        round_half_up(elapsed_days("registered_at", "first_order_at"), 1).alias(
            "days_to_first_order"
        ),
        F.when(has_orders, frequency_band("orders")).alias("frequency_segment"),
        F.when(has_orders, recency_band(recency)).alias("recency_segment"),
    )


def channel_crosstab(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Signup channel against order channel: traders, orders and value per pair."""
    # One row per user and order channel before the join, so an account with many orders is no hot key.
    per_user = (
        known_users(dated(trades))
        .groupBy("user_id", label_or_unknown("order_channel").alias("order_channel"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    )
    g = (
        per_user.join(account_channels(accounts).withColumnRenamed("channel", "signup_channel"), "user_id")
        .groupBy("signup_channel", "order_channel")
        .agg(
            F.count("user_id").alias("traders"),
            F.sum("orders").alias("orders"),
            F.sum("amount").alias("amount"),
        )
    )
    return g.select(
        "signup_channel",
        "order_channel",
        "traders",
        F.col("orders").cast("bigint").alias("orders"),
        round_half_up("amount", 2).alias("gross_revenue"),
    ).orderBy("signup_channel", F.desc("orders"), "order_channel")
