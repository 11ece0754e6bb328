"""Data-quality audits of the loaded tables: load summary, duplicates, orphans, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.columns import elapsed_days, price_times_grams, round_half_up
from aurum.operators.dedup import ACCOUNT_COLUMNS, TRADE_VALUE_ORDER
from aurum.operators.joins import join_users

MISMATCH_TOLERANCE = 0.01


def load_summary(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows per export file in each table, plus one total row per table (source_file NULL)."""

    def summary(df: DataFrame, name: str) -> DataFrame:
        per_file = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
        rolled = per_file.rollup("source_file").agg(
            F.sum("rows").alias("row_count"), F.count("source_file").alias("file_count")
        )
        return rolled.select(
            F.lit(name).alias("table_name"),
            "source_file",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("file_count").cast("bigint").alias("file_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )

    return (
        summary(trades, "trades")
        .unionByName(summary(accounts, "accounts"))
        .orderBy("table_name", F.asc_nulls_first("source_file"))
    )


def timestamp_profile(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Earliest, latest and missing count of the order time and the registration time."""

    def profile(df: DataFrame, table: str, column: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("missing"),
            F.min(column).alias("earliest"),
            F.max(column).alias("latest"),
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "row_count",
            "missing",
            "earliest",
            "latest",
        )

    return profile(trades, "trades", "ordered_at").unionByName(
        profile(accounts, "accounts", "registered_at")
    )


def duplicate_orders(trades: DataFrame) -> DataFrame:
    """Orders with two or more rows: copies, export files and distinct versions.

    Versions are counted per order as distinct value tuples, in two levels
    (order, tuple) then order, so no distinct count needs an ``Expand``.
    """
    version = F.struct(*TRADE_VALUE_ORDER)
    per_version = trades.groupBy("order_id", version.alias("v")).agg(F.count(F.lit(1)).alias("rows"))
    per_file = trades.groupBy("order_id", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    files = per_file.groupBy("order_id").agg(
        F.sum("rows").alias("copies"), F.count("source_file").alias("files")
    )
    versions = per_version.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    return (
        files.where(F.col("copies") >= 2)
        .join(versions, "order_id")
        .select(
            "order_id",
            F.col("copies").cast("bigint").alias("copies"),
            F.col("files").cast("bigint").alias("files"),
            F.col("versions").cast("bigint").alias("versions"),
        )
        .orderBy("order_id")
    )


def orphan_trades(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders whose user is missing (``no_user``) or has no account row (``no_account``)."""
    known = accounts.select("user_id").distinct()
    no_account = join_users(trades.where(F.col("user_id").isNotNull()), known, "left_anti")
    rows = trades.where(F.col("user_id").isNull()).withColumn("reason", F.lit("no_user")).unionByName(
        no_account.withColumn("reason", F.lit("no_account"))
    )
    return (
        rows.groupBy("order_id", "user_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("order_id", F.asc_nulls_first("user_id"))
    )


def trade_value_mismatch(trades: DataFrame, tol: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Orders whose value differs from price × grams by more than ``tol`` (relative)."""
    rows = trades.select("order_id", "source_file", "amount", price_times_grams().alias("expected_amount"))
    gap = F.abs(F.col("amount") - F.col("expected_amount"))
    scale = F.greatest(F.abs("amount"), F.abs("expected_amount"))
    bad = rows.where((scale > 0) & (gap > F.lit(tol).cast("decimal(10,4)") * scale))
    return (
        bad.groupBy("order_id", "source_file", "amount", "expected_amount")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "order_id",
            "source_file",
            "amount",
            "expected_amount",
            (gap.cast("double") / scale.cast("double")).alias("relative_gap"),
            "rows",
        )
        .orderBy("order_id", "source_file", "amount")
    )


def profile_order_reconciliation(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Users whose stored order counter differs from their distinct orders in the order table.

    The current row per user is the one from the greatest export file, then
    the greatest counter (NULL lowest).
    """
    current = accounts.groupBy("user_id").agg(
        F.max(F.struct("source_file", "profile_orders")).alias("_cur")
    ).select("user_id", F.col("_cur.profile_orders").alias("profile_orders"))
    counted = (
        trades.where(F.col("user_id").isNotNull())
        .select("user_id", "order_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("counted_orders"))
    )
    rows = current.join(counted, "user_id", "left").withColumn(
        "counted_orders", F.coalesce("counted_orders", F.lit(0)).cast("bigint")
    )
    return (
        rows.where(
            F.col("profile_orders").isNull() | (F.col("profile_orders") != F.col("counted_orders"))
        )
        .select(
            "user_id",
            "profile_orders",
            "counted_orders",
            (F.col("profile_orders") - F.col("counted_orders")).alias("difference"),
        )
        .orderBy("user_id")
    )


def orders_before_registration(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Users whose first dated order precedes their registration time."""
    regs = (
        accounts.where(F.col("registered_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registered_at").alias("registered_at"))
    )
    orders = (
        trades.where(F.col("ordered_at").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.min("ordered_at").alias("ordered_at"))
    )
    early = (
        join_users(orders, regs)
        .groupBy("user_id", "registered_at")
        .agg(
            F.min("ordered_at").alias("first_order_at"),
            F.count_if(F.col("ordered_at") < F.col("registered_at")).alias("orders_before"),
        )
    )
    return (
        early.where(F.col("first_order_at") < F.col("registered_at"))
        .select(
            "user_id",
            "registered_at",
            "first_order_at",
            "orders_before",
            round_half_up(elapsed_days("first_order_at", "registered_at"), 1).alias("lead_days"),
        )
        .orderBy("user_id")
    )


def account_duplicates(accounts: DataFrame) -> DataFrame:
    """User ids with two or more account rows: copies, files, versions and the latest file."""
    values = [c for c in ACCOUNT_COLUMNS if c not in ("user_id", "source_file")]
    per_file = accounts.groupBy("user_id", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    files = per_file.groupBy("user_id").agg(
        F.sum("rows").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.max("source_file").alias("latest_file"),
    )
    versions = (
        accounts.groupBy("user_id", F.struct(*values).alias("v"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return (
        files.where(F.col("copies") >= 2)
        .join(versions, "user_id")
        .select(
            "user_id",
            F.col("copies").cast("bigint").alias("copies"),
            F.col("files").cast("bigint").alias("files"),
            F.col("versions").cast("bigint").alias("versions"),
            (F.col("versions") > 1).alias("conflicting"),
            "latest_file",
        )
        .orderBy("user_id")
    )


def channel_variants(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw channel texts that collapse to the same trimmed, lower-cased label.

    The analyses compare channel text exactly, so ``web``, ``Web`` and
    ``web `` count as three channels.  This audit lists, for the order
    channel and the signup channel, every raw text whose normalized label is
    shared with another text, with its rows and distinct users, so the
    variants can be fixed at the source.
    """

    def variants(df: DataFrame, column: str, source: str) -> DataFrame:
        rows = df.where(F.col(column).isNotNull()).select(
            F.col(column).alias("raw_text"), "user_id"
        )
        per_text = (
            rows.groupBy("raw_text", "user_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("raw_text")
            .agg(F.sum("rows").alias("rows"), F.count("user_id").alias("users"))
            .withColumn("normalized", F.lower(F.btrim(F.col("raw_text"), F.lit(" \t\n\r"))))
        )
        # One row per distinct raw text: a small table, counted per label by a window.
        variants_of = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
        return (
            per_text.withColumn("variants", variants_of)
            .where(F.col("variants") > 1)
            .select(
                F.lit(source).alias("source"),
                "normalized",
                "raw_text",
                F.col("variants").cast("bigint").alias("variants"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("users").cast("bigint").alias("users"),
            )
        )

    return (
        variants(trades, "order_channel", "order_channel")
        .unionByName(variants(accounts, "signup_channel", "signup_channel"))
        .orderBy("source", "normalized", "raw_text")
    )


LATE_AFTER_DAYS = 28


def export_lateness(trades: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order export file: how many of its dated rows arrived well after their order time.

    The export date is the first ``yyyy-MM-dd`` in the file name (NULL when
    the name has none).  A row is late when it was ordered more than
    ``late_after_days`` days before that date.  Late rows still count in the
    month or day they belong to; this audit shows how far back an export
    revises earlier periods.
    """
    rows = trades.select(
        "source_file",
        "ordered_at",
        F.try_to_date(
            F.nullif(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1), F.lit("")), "yyyy-MM-dd"
        ).alias("export_date"),
    )
    lag = F.datediff(F.col("export_date"), F.to_date("ordered_at"))
    g = rows.groupBy("source_file", "export_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ordered_at").alias("dated_rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )
    return g.select(
        "source_file",
        "export_date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("dated_rows").cast("bigint").alias("dated_rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
    ).orderBy("source_file")
