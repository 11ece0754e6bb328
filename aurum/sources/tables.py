"""Stored tables: read, replace and lay out Parquet tables by name."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

TRADES = "trades"
ACCOUNTS = "accounts"
ORDER_EXPORTS = "order_exports"
USER_EXPORTS = "user_exports"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, path: str, require_rows: bool = True) -> DataFrame:
    """Read a stored table and fail early when it is missing or empty."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # the path does not exist or holds no Parquet files
        raise FileNotFoundError(f"no table at {path}: {exc}") from exc
    if require_rows and df.limit(1).count() == 0:
        raise ValueError(f"table at {path} holds no rows")
    return df


def store_by_user(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` bucketed by ``user_id``, and return it.

    Aggregates per user and joins on the user read such a table without a shuffle
    of it. All rows of a user are in one bucket, so it suits tables in which no
    user has many. The buckets are known only through the catalog, where the table
    gets a name made from its path; read by its path it is an ordinary table.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"aurum_by_user_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    (
        df.repartition(buckets, "user_id")  # one file for each bucket
        .write.mode("overwrite")
        .bucketBy(buckets, "user_id")
        .sortBy("user_id")
        .saveAsTable(name, path=path)
    )
    return spark.table(name)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite the table at ``path`` with ``df`` and return the rows written.

    The count is taken from the written Parquet files, whose footers hold
    row counts, so the input plan runs once.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()
