"""The command line: listing jobs, running one, and loading CSV export folders."""

from __future__ import annotations

import os

from aurum.__main__ import job_names, main
from tests.conftest import data_root


def test_list_and_run_one_job(spark, tmp_path, capsys):
    assert "monthly_revenue" in job_names() and "cohort_retention" in job_names()
    out = tmp_path / "monthly"
    assert main(["job", "monthly_revenue", "--tables", os.path.join(data_root(), "sf0.001"), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_load_export_folders(spark, tmp_path):
    # Made-up export files, one order file and one user file.
    orders = tmp_path / "orders"
    users = tmp_path / "users"
    orders.mkdir()
    users.mkdir()
    (orders / "o 1.csv").write_text(
        "id,user,createdAt,totalValue,requestPrice,requestVolume,fee,comeFrom\n"
        "1,7,2025-01-02 10:00:00,\"12,5\",50,0.25,0.01,web\n"
        "2,8,junk,10,5,2,0.01,app\n"
    )
    (users / "u.csv").write_text("id,CreatedAt,Gender,VerificationStatus\n7,2024-12-01,F,1.0\n")
    out = tmp_path / "gold"
    assert main(["load", "--orders", str(orders), "--users", str(users), "--out", str(out)]) == 0
    trades = spark.read.parquet(str(out / "trades.parquet"))
    assert trades.count() == 2 and trades.where("ordered_at IS NULL").count() == 1
    assert spark.read.parquet(str(out / "accounts.parquet")).first()["kyc_level"] == 1


def test_analyses_from_sql_files(spark, tmp_path):
    query = tmp_path / "orders_per_channel.sql"
    query.write_text("SELECT order_channel, COUNT(*) AS trades FROM trades GROUP BY order_channel -- every order once\n")
    tables, out = os.path.join(data_root(), "sf0.001"), tmp_path / "results"
    assert main(["analyses", "--tables", tables, "--out", str(out), "--sql", str(query)]) == 0
    counted = spark.read.parquet(str(out / "orders_per_channel")).agg({"trades": "sum"}).first()[0]
    assert counted == spark.read.parquet(f"{tables}/trades.parquet").count()
