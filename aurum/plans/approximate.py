"""Sketch-based dashboards: approximate distinct traders, percentiles, tier cut points, heavy hitters.

These trade exactness for bounded memory per group: HyperLogLog++ for
distinct counts and Greenwald-Khanna summaries for percentiles, both
merged map-side, so no group's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.columns import label_or_unknown, month_label
from aurum.operators.rollups import dated, known_users

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
TIER_QUANTILES = [0.2, 0.4, 0.6, 0.8]
HEAVY_SHARE = 0.01


def approx_monthly_active_traders(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct traders and exact orders per month and order channel."""
    rows = known_users(dated(trades)).select(
        month_label("ordered_at").alias("month"),
        label_or_unknown("order_channel").alias("channel"),
        "user_id",
    )
    return (
        rows.groupBy("month", "channel")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_traders"),
            F.count(F.lit(1)).alias("orders"),
        )
        .orderBy("month", "channel")
    )


def order_value_percentiles(trades: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    rows = dated(trades).withColumn("month", month_label("ordered_at"))
    g = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "month",
        "orders",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    ).orderBy("month")


def approx_value_tier_bounds(
    trades: DataFrame, quantiles: list[float] = TIER_QUANTILES, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate lifetime-value cut points between tiers, without a global sort."""
    per_user = known_users(dated(trades)).groupBy("user_id").agg(F.sum("amount").alias("total"))
    g = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("total", quantiles, accuracy).alias("cuts"),
    )
    q = F.array(*[F.lit(x) for x in quantiles])
    return g.select(
        F.posexplode(F.arrays_zip(q.alias("quantile"), F.col("cuts").alias("cut"))).alias("i", "p"),
        "users",
    ).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.cut").cast("double").alias("cut_value"),
        "users",
    ).orderBy("quantile")


def heavy_hitter_traders(trades: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Traders placing at least ``share`` of all orders with a known user, dated or not.

    Per-user counts are combined map-side, so a market-making account costs
    one partial row per task; the reported counts are exact, which is
    within any approximation bound.
    """
    rows = known_users(trades)
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
    total = rows.count()
    if total == 0:
        return per_user.where(F.lit(False)).select(
            "user_id",
            F.col("orders").cast("double").alias("approx_orders"),
            F.lit(0.0).alias("share"),
        )
    return (
        per_user.where(F.col("orders") >= F.lit(share * total))
        .select(
            "user_id",
            F.col("orders").cast("double").alias("approx_orders"),
            (F.col("orders") / F.lit(float(total))).alias("share"),
        )
        .orderBy(F.desc("approx_orders"), "user_id")
    )
