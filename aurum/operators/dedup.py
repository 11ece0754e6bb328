"""Pick one row per key from repeated and revised copies.

Choices are made with ``max``/``min`` over structs, which Spark aggregates
partially on the map side, so a key with very many copies never gathers all
of them in one task.  Struct ordering compares fields left to right with
NULL lowest, which is the tie-breaking rule the tables need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADE_COLUMNS = [
    "order_id",
    "user_id",
    "ordered_at",
    "amount",
    "unit_price",
    "quantity",
    "fee_rate",
    "order_channel",
    "source_file",
]

ACCOUNT_COLUMNS = [
    "user_id",
    "registered_at",
    "birthdate",
    "gender",
    "signup_channel",
    "prior_channels",
    "account_type",
    "kyc_level",
    "profile_orders",
    "deposits",
    "withdrawals",
    "asset_withdrawals",
    "source_file",
]

# Tie-breaking order of a trade's copies after the export file.
TRADE_VALUE_ORDER = [
    "ordered_at",
    "amount",
    "unit_price",
    "quantity",
    "fee_rate",
    "order_channel",
    "user_id",
]


def extreme_per_key(df: DataFrame, key: str, order: list[str], largest: bool) -> DataFrame:
    """One row per ``key``: the largest (or smallest) by ``order``, then by the other columns.

    The remaining columns are appended to the comparison, so exact ties
    collapse and the choice is deterministic.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.max(packed) if largest else F.min(packed)
    return df.groupBy(key).agg(pick.alias("_row")).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key]
    ).select(*df.columns)


def latest_trades(trades: DataFrame) -> DataFrame:
    """One row per order_id: the copy from the greatest export file wins.

    Within that file the greatest row by time, amount, price, grams, fee
    rate, channel and user wins (NULL lowest); values are unchanged.
    """
    return extreme_per_key(
        trades.select(*TRADE_COLUMNS), "order_id", ["source_file"] + TRADE_VALUE_ORDER, largest=True
    )



def current_accounts(accounts: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """One account row per ``keys`` (by default per user) from the latest export holding it.

    Within the latest file, the greatest ``profile_orders`` wins, then the
    greatest ``deposits``, then the smallest by the remaining columns in
    table order, NULL lowest throughout.  The first aggregate finds the
    winning (file, orders, deposits) triple per key; the rows that carry it
    are then reduced to the smallest by the remaining columns.
    """
    df = accounts.select(*ACCOUNT_COLUMNS)
    keys = list(keys)
    desc = [c for c in ("source_file", "profile_orders", "deposits") if c not in keys]
    rest = [c for c in ACCOUNT_COLUMNS if c not in desc and c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*desc)).alias("_best"))
    winners = df.join(best, keys).where(F.struct(*desc).eqNullSafe(F.col("_best")))
    return (
        winners.groupBy(*keys)
        .agg(F.min(F.struct(*rest, *desc)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in ACCOUNT_COLUMNS if c not in keys])
        .select(*ACCOUNT_COLUMNS)
    )
