"""Relational building blocks against brute-force results on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aurum.operators.dedup import current_accounts, latest_trades
from aurum.operators.ranking import assign_tiles, global_rank, tile_of_rank


def brute_tiles(n: int, tiles: int) -> list[int]:
    base, extra = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (base + (1 if t < extra else 0))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 11, 23, 100])
def test_tile_formula_matches_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank").withColumn("n", F.lit(n))
    got = [r[0] for r in df.orderBy("rank").select(tile_of_rank(F.col("rank"), F.col("n"), 5)).collect()]
    assert got == brute_tiles(n, 5)


def test_global_rank_with_ties_and_null_keys(spark):
    rng = random.Random(3)
    # Made-up totals with many ties (a third of users at zero) and one NULL user.
    rows = [(i, float(rng.choice([0, 0, 0, 5, 7, 9, 11]))) for i in range(1, 400)] + [(None, 5.0)]
    df = spark.createDataFrame(rows, "user_id bigint, total double").repartition(7)
    order = [F.col("total").desc(), F.col("user_id").asc_nulls_first()]
    ranked = global_rank(df, order, partitions=5)
    got = {(r["user_id"], r["rank"]) for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], -1 if r[0] is None else r[0]))
    assert got == {(u, i + 1) for i, (u, _) in enumerate(expected)}
    window_ntile = df.select(
        "user_id", F.ntile(5).over(Window.orderBy(*order)).alias("t")
    ).collect()
    tiled = assign_tiles(df, order, 5).select("user_id", "tile").collect()
    assert {(r[0], r[1]) for r in tiled} == {(r[0], r[1]) for r in window_ntile}



def test_latest_trades_prefers_latest_file_then_values(spark):
    df = spark.createDataFrame(
        [
            (1, 10, None, 5, 1, 1, 0, "web", "a.csv"),
            (1, 10, None, 9, 1, 1, 0, "web", "b.csv"),
            (1, 10, None, 7, 1, 1, 0, "app", "b.csv"),
            (2, None, None, 1, 1, 1, 0, None, "a.csv"),
            (2, None, None, 1, 1, 1, 0, None, "a.csv"),
        ],
        "order_id bigint, user_id bigint, ordered_at timestamp_ntz, amount int, unit_price int, quantity int, fee_rate int, order_channel string, source_file string",
    )
    for c in ("amount", "unit_price", "quantity"):
        df = df.withColumn(c, F.col(c).cast("decimal(24,6)"))
    df = df.withColumn("fee_rate", F.col("fee_rate").cast("decimal(12,8)"))
    got = {r["order_id"]: r for r in latest_trades(df).collect()}
    assert len(got) == 2 and str(got[1]["amount"]) == "9.000000" and got[1]["source_file"] == "b.csv"


def test_current_accounts_rule(spark):
    schema = (
        "user_id bigint, registered_at timestamp_ntz, birthdate string, gender string, signup_channel string, "
        "prior_channels string, account_type string, kyc_level int, profile_orders bigint, deposits decimal(24,6), "
        "withdrawals decimal(24,6), asset_withdrawals decimal(24,6), source_file string"
    )
    rows = [
        (1, None, None, "F", "web", None, None, 1, 5, None, None, None, "u_2025-01.csv"),
        (1, None, None, "F", "app", None, None, 1, 7, None, None, None, "u_2025-01.csv"),
        (1, None, None, "F", "old", None, None, 1, 99, None, None, None, "u_2024-12.csv"),
        (2, None, None, "M", "b", None, None, 0, None, None, None, None, "u_2025-01.csv"),
        (2, None, None, "M", "a", None, None, 0, None, None, None, None, "u_2025-01.csv"),
    ]
    got = {r["user_id"]: r["signup_channel"] for r in current_accounts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: "app", 2: "a"}
