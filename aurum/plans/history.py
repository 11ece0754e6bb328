"""Keyed tables built from repeated exports: deduplicated orders, upserts and account history.

Incremental merges are stored merge-on-read: each applied export batch is
written as its own partition (overwriting that partition makes a re-apply
idempotent), a small log records the applied batches, and the current
table is the latest copy per key over all partitions.  Applying a batch
therefore costs the size of the batch, not of the table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from aurum.functions.columns import month_label
from aurum.operators.dedup import (
    ACCOUNT_COLUMNS,
    TRADE_COLUMNS,
    TRADE_VALUE_ORDER,
    current_accounts,
    latest_trades,
)


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per order: the copy from the latest export file wins (values unchanged)."""
    return latest_trades(trades)


def upsert_accounts(accounts: DataFrame) -> DataFrame:
    """Current account dimension: one row per user from the latest export holding them."""
    return current_accounts(accounts)


# Log of an account dimension's finished versions and the folder that holds each.
VERSION_SCHEMA = "version long, folder string"


def stored_accounts(spark: SparkSession, path: str) -> tuple[DataFrame, int] | None:
    """The newest finished version of the account dimension at ``path`` and its number, or None before the first."""
    try:
        newest = spark.read.schema(VERSION_SCHEMA).parquet(f"{path.rstrip('/')}/versions").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None
    return (spark.read.parquet(f"{path.rstrip('/')}/{newest.folder}"), newest.version) if newest else None


def merge_accounts(accounts: DataFrame, path: str) -> DataFrame:
    """Merge account rows into the account dimension stored at ``path`` and return it.

    Per user the row of the latest export wins, whether it is stored or new;
    users that only one side holds are kept.  The result is written to a folder
    of its own and entered in the log of versions when it is complete, so a run
    that is stopped leaves the old state and the next one succeeds.  Merging the
    same rows again changes nothing.  Earlier versions stay until the table's
    owner removes them.
    """
    spark = accounts.sparkSession
    rows, version = accounts.select(*ACCOUNT_COLUMNS), 1
    before = stored_accounts(spark, path)
    if before is not None:
        rows, version = before[0].select(*ACCOUNT_COLUMNS).unionByName(rows), before[1] + 1
    folder = f"data/{version}-{uuid.uuid4().hex[:12]}"
    current_accounts(rows).write.parquet(f"{path.rstrip('/')}/{folder}")
    log = spark.createDataFrame([(version, folder)], VERSION_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/versions")
    return spark.read.parquet(f"{path.rstrip('/')}/{folder}").select(*ACCOUNT_COLUMNS)


HISTORY_COLUMNS = [
    "registered_at",
    "signup_channel",
    "kyc_level",
    "profile_orders",
    "deposits",
    "withdrawals",
]


def account_history(accounts: DataFrame) -> DataFrame:
    """Versioned account history across monthly exports.

    Per user and export file the row chosen as in :func:`upsert_accounts`
    stands for that file.  Consecutive files with equal rows (all columns
    but ``source_file``) form one version.  A user has at most one row per
    export file, so the per-user windows are bounded by the number of files.
    """
    per_file = current_accounts(accounts, keys=("user_id", "source_file"))
    values = [c for c in ACCOUNT_COLUMNS if c not in ("user_id", "source_file")]
    w = Window.partitionBy("user_id").orderBy("source_file")
    row = F.struct(*values)
    changed = F.coalesce(~row.eqNullSafe(F.lag(row).over(w)), F.lit(True))
    numbered = per_file.withColumn("_changed", changed.cast("int")).withColumn(
        "version", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    versions = numbered.groupBy("user_id", "version").agg(
        F.min("source_file").alias("valid_from_file"),
        F.min(F.struct(*HISTORY_COLUMNS)).alias("_v"),
    )
    wv = Window.partitionBy("user_id").orderBy("version")
    nxt = F.lead("valid_from_file").over(wv)
    return versions.select(
        "user_id",
        "version",
        "valid_from_file",
        nxt.alias("valid_to_file"),
        nxt.isNull().alias("is_current"),
        *[F.col(f"_v.{c}").alias(c) for c in HISTORY_COLUMNS],
    ).orderBy("user_id", "version")


def store_account_history(accounts: DataFrame, path: str) -> DataFrame:
    """Write the account history as a stored table keyed by user and version."""
    account_history(accounts).write.mode("overwrite").parquet(path)
    return accounts.sparkSession.read.parquet(path)


def write_trades_clustered(trades: DataFrame, path: str) -> DataFrame:
    """Store the order table partitioned by order month and sorted by user and time.

    Rows are range-partitioned on (month, user, time) so tasks are evenly
    sized even when one month or one user is large, and each task writes
    sorted runs into the month folders it covers.  The stored copy is
    replaced whole and returned as read back.
    """
    spark = trades.sparkSession
    laid_out = trades.select(*TRADE_COLUMNS).withColumn("order_month", month_label("ordered_at"))
    keys = [F.col("order_month").asc_nulls_first(), F.col("user_id").asc_nulls_first(), F.col("ordered_at").asc_nulls_first()]
    (
        laid_out.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy("order_month")
        .parquet(path)
    )
    schema = laid_out.schema
    return spark.read.schema(schema).parquet(path).select(*TRADE_COLUMNS, "order_month")


# Log of applied export batches: one row per batch with the partition it wrote.
APPLIED_SCHEMA = T.StructType(
    [T.StructField("batch", T.StringType()), T.StructField("rows", T.LongType())]
)


def _applied_batches(spark: SparkSession, log_path: str) -> set[str]:
    """Names of the batches recorded in the applied log (empty before the first batch)."""
    try:
        log = spark.read.schema(APPLIED_SCHEMA).parquet(log_path)
        return {r[0] for r in log.select("batch").distinct().collect()}
    except AnalysisException:
        return set()


def apply_batches(rows: DataFrame, table_path: str) -> None:
    """Apply export batches (rows tagged with their ``source_file``) to the keyed order table.

    Each batch's latest copy per order is written as partition
    ``batch=<source_file>``; partitions of the batches present are
    overwritten, others are untouched, so re-applying a batch is harmless.
    The applied log is appended after the data is in place.
    """
    key = F.struct("source_file", *TRADE_VALUE_ORDER)
    per_batch = (
        rows.select(*TRADE_COLUMNS)
        .groupBy("order_id", F.col("source_file").alias("batch"))
        .agg(F.max(key).alias("_row"))
        .select("order_id", *[F.col(f"_row.{c}").alias(c) for c in TRADE_COLUMNS if c != "order_id"], "batch")
    )
    (
        per_batch.repartitionByRange("batch", "order_id")  # a large batch is written by several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(os.path.join(table_path, "data"))
    )
    applied = rows.groupBy(F.col("source_file").alias("batch")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    applied.select("batch", F.col("rows").cast("long")).write.mode("append").parquet(
        os.path.join(table_path, "applied")
    )


def merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current state of a merged order table: the copy from the greatest batch per order."""
    data = spark.read.parquet(os.path.join(table_path, "data"))
    return latest_trades(data.select(*TRADE_COLUMNS))


def merge_trades(trades: DataFrame, table_path: str) -> DataFrame:
    """Upsert the order rows batch by batch (one batch per export file, in name order).

    Batches already in the applied log are skipped, so a rerun or a restart
    after a stop applies only what is missing.  Pending batches are applied
    together: each is its own partition and the greatest batch wins on read,
    which is the result of applying them one after another in name order.
    Returns the final table, equal to :func:`dedup_trades` of the applied rows.
    """
    spark = trades.sparkSession
    done = _applied_batches(spark, os.path.join(table_path, "applied"))
    pending = trades
    if done:
        applied = spark.createDataFrame([(b,) for b in sorted(done)], "source_file string")
        pending = trades.join(applied, "source_file", "left_anti")
    if pending.limit(1).count() > 0:
        apply_batches(pending, table_path)
    elif not done:
        return trades.select(*TRADE_COLUMNS).limit(0)
    return merged_table(spark, table_path)


def verification_upgrades(accounts: DataFrame) -> DataFrame:
    """Per export file: users whose account became verified since their previous version.

    Built on :func:`account_history`: a version counts when its
    identity-check level is 1 or more and the user's previous version was
    unverified (level NULL or 0).  ``upgraded_users`` counts those users in
    the export file where the new version starts; ``users_in_file`` is the
    number of users the file holds, for a rate.
    """
    versions = account_history(accounts)
    w = Window.partitionBy("user_id").orderBy("version")
    verified = F.coalesce(F.col("kyc_level") >= 1, F.lit(False))
    prev_verified = F.lag(verified).over(w)
    upgrades = (
        versions.select("user_id", "valid_from_file", verified.alias("v"), prev_verified.alias("pv"))
        .where(F.col("v") & (F.col("pv") == F.lit(False)))
        .groupBy(F.col("valid_from_file").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("upgraded_users"))
    )
    in_file = accounts.groupBy("source_file").agg(F.count_distinct("user_id").alias("users_in_file"))
    return (
        in_file.join(upgrades, "source_file", "left")
        .select(
            "source_file",
            F.col("users_in_file").cast("bigint").alias("users_in_file"),
            F.coalesce("upgraded_users", F.lit(0)).cast("bigint").alias("upgraded_users"),
        )
        .orderBy("source_file")
    )
