"""Keyed merges and streaming jobs: equal to the batch result, idempotent, resumable."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aurum.operators.dedup import latest_trades
from aurum.plans import history
from tests.conftest import data_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def trades(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "trades.parquet"))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="aurum-test-")


def test_merge_trades_equals_dedup_and_is_idempotent(trades):
    table = os.path.join(scratch(), "merged")
    files = sorted(r[0] for r in trades.select("source_file").distinct().collect())
    first_half = trades.where(F.col("source_file").isin(files[: len(files) // 2]))
    # A stop after the first half of the batches, then a full rerun.
    history.merge_trades(first_half, table)
    merged = history.merge_trades(trades, table)
    expected = rows(latest_trades(trades))
    assert rows(merged) == expected
    again = history.merge_trades(trades, table)
    assert rows(again) == expected


def test_clustered_copy_reads_back_the_same_rows(trades):
    path = os.path.join(scratch(), "clustered")
    stored = history.write_trades_clustered(trades, path)
    assert stored.count() == trades.count()
    month = stored.where(F.col("order_month") == "2024-03")
    direct = trades.where(F.date_format("ordered_at", "yyyy-MM") == "2024-03")
    assert rows(month.drop("order_month")) == rows(direct)


def test_clustered_files_are_sorted_by_user_and_time(spark, trades):
    path = os.path.join(scratch(), "clustered")
    history.write_trades_clustered(trades, path)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    longest = 0
    for name in sorted(files, key=os.path.getsize)[-5:]:
        found = pq.ParquetFile(name).read(columns=["user_id", "ordered_at"]).to_pylist()
        keys = [(r["user_id"] is not None, r["user_id"] or 0, r["ordered_at"] is not None, str(r["ordered_at"])) for r in found]
        assert keys == sorted(keys)
        longest = max(longest, len(set(keys)))
    assert longest > 10


def land(df, key: str, folder: str) -> str:
    df.withColumn("export_file", F.col(key)).repartition("export_file").write.partitionBy(
        "export_file"
    ).parquet(folder)
    return folder
