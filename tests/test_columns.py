"""Scalar column functions against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aurum.functions.columns import (
    count_ratio,
    elapsed_days_double,
    elapsed_weeks,
    frequency_band,
    mean_of,
    recency_band,
    round_half_up,
    tier_label,
    verification_label,
    week_label,
)


def test_week_label_matches_strftime_for_fifty_years(spark):
    days = spark.sql(
        "SELECT explode(sequence(DATE'1990-01-01', DATE'2040-12-31', INTERVAL 1 DAY)) AS d"
    ).select(F.col("d").cast("timestamp_ntz").alias("t"))
    got = days.select("t", week_label("t").alias("w")).collect()
    assert len(got) > 18000
    for r in got:
        assert r["w"] == r["t"].strftime("%Y-%W"), r["t"]


def test_elapsed_weeks_boundaries(spark):
    start = dt.datetime(2025, 1, 1, 10, 0, 0)
    cases = [
        (start, 0),
        (start + dt.timedelta(days=7) - dt.timedelta(microseconds=1), 0),
        (start + dt.timedelta(days=7), 1),
        (start + dt.timedelta(days=13, hours=23, minutes=59, seconds=59), 1),
        (start - dt.timedelta(microseconds=1), -1),
        (start + dt.timedelta(days=7 * 52 * 30), 52 * 30),
    ]
    df = spark.createDataFrame([(start, end) for end, _ in cases], "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_weeks("s", "e")).collect()]
    assert got == [w for _, w in cases]


def test_elapsed_days_double_is_the_nearest_double(spark):
    from fractions import Fraction

    base = dt.datetime(2025, 1, 1)
    spans = [
        dt.timedelta(0),
        dt.timedelta(microseconds=1),
        dt.timedelta(days=16, hours=18, minutes=9, seconds=33, microseconds=760000),
        dt.timedelta(days=1, seconds=1, microseconds=1),
        -dt.timedelta(days=3, hours=7, microseconds=123457),
        dt.timedelta(days=20000, microseconds=999999),
    ]
    rows = [(base, base + d) for d in spans]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_days_double("a", "b")).collect()]
    for d, value in zip(spans, got):
        micros = (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds
        assert value == float(Fraction(micros, 86_400_000_000)), d


def test_rounding_is_half_away_from_zero_on_exact_values(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.675"),), (Decimal("0.125"),)],
        "x decimal(10,3)",
    )
    assert [r[0] for r in df.select(round_half_up("x", 2)).collect()] == [1.01, -1.01, 2.68, 0.13]
    ratios = spark.createDataFrame([(151, 504), (1, 3), (2, 3), (1, 0), (5, 8)], "a bigint, b bigint")
    got = [r[0] for r in ratios.select(count_ratio("a", "b", 4)).collect()]
    assert got == [0.2996, 0.3333, 0.6667, None, 0.625]
    means = spark.createDataFrame([(Decimal("10.005000"), 1), (Decimal("1.000000"), 3)], "s decimal(34,6), n bigint")
    assert [r[0] for r in means.select(mean_of("s", "n", 2)).collect()] == [10.01, 0.33]


def test_band_edges(spark):
    freq = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 9, 10)], "n bigint")
    assert [r[0] for r in freq.select(frequency_band("n")).collect()] == [
        "One-Time Buyer",
        "Occasional Trader",
        "Occasional Trader",
        "Regular Trader",
        "Regular Trader",
        "Power Trader",
    ]
    days = spark.createDataFrame([(Decimal(d),) for d in ("-3", "30", "31", "90", "91", "180", "181")], "d decimal(10,0)")
    assert [r[0] for r in days.select(recency_band("d")).collect()] == [
        "Active (≤30d)",
        "Active (≤30d)",
        "Warm (31–90d)",
        "Warm (31–90d)",
        "At Risk (91–180d)",
        "At Risk (91–180d)",
        "Churned (>180d)",
    ]


def test_labels(spark):
    tiles = spark.createDataFrame([(t,) for t in (1, 2, 3, 4, 5)], "t bigint")
    assert [r[0] for r in tiles.select(tier_label("t")).collect()] == [
        "Top 20%",
        "Upper-Mid 20–40%",
        "Mid 40–60%",
        "Lower-Mid 60–80%",
        "Bottom 20%",
    ]
    levels = spark.createDataFrame([(None,), (0,), (1,), (3,)], "k int")
    assert [r[0] for r in levels.select(verification_label("k")).collect()] == [
        "Unverified",
        "Unverified",
        "Verified",
        "Verified",
    ]
