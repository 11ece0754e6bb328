"""Analysts' SQL files: which statement is live, what is stored, and what a bad file changes."""

from __future__ import annotations

import os

import pytest

from aurum.plans.reports import live_query, run_sql_reports
from tests.conftest import data_root

FILE = """-- Revenue; by month
/* SELECT old FROM trades; */
SELECT month, '-- not; a /* comment */' AS note, "quoted;" AS q, `odd;name`
FROM trades -- trailing; words
;

-- SELECT a.b
--   FROM accounts;
/* SELECT 2;
   unfinished
"""


def test_the_one_live_query_is_found():
    found = live_query(FILE)
    assert found.startswith("SELECT month") and found.endswith("FROM trades")
    assert "'-- not; a /* comment */'" in found and '"quoted;"' in found and "`odd;name`" in found
    assert live_query("SELECT 'it''s; \\'so\\';' AS a;;") == "SELECT 'it''s; \\'so\\';' AS a"
    assert live_query("SELECT /*+ BROADCAST(a) */ 1/**/+1") == "SELECT /*+ BROADCAST(a) */ 1 +1"
    for text in ("", "-- SELECT 1;", "SELECT 1; SELECT 2"):
        with pytest.raises(ValueError):
            live_query(text)


def test_reports_run_past_missing_and_broken_files(spark, tmp_path):
    queries = {
        "a/same.sql": "SELECT COUNT(*) AS trades FROM trades;",
        "b/same.sql": "WITH trades AS (SELECT * FROM accounts) SELECT 'trades' AS t, NULL AS n, 1 AS x, 2 AS X FROM trades LIMIT 3",
        "bad.sql": "SELECT no_such_column FROM accounts",
        "drop.sql": "DROP VIEW trades",
        "months.sql": FILE.replace("month,", "date_format(ordered_at, 'yyyy-MM') AS month,").replace("`odd;name`", "1 AS `odd;name`"),
    }
    for name, text in queries.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    spark.range(3).createOrReplaceTempView("trades")
    tables = {name: os.path.join(data_root(), "sf0.001", f"{name}.parquet") for name in ("trades", "accounts")}
    files = ["a/same.sql", "gone.sql", "bad.sql", "drop.sql", "b/same.sql", "months.sql"]
    found = run_sql_reports(spark, tables, files, str(tmp_path / "out"), str(tmp_path)).collect()
    assert [(r.position, r.file) for r in found] == list(enumerate(files, 1))
    assert [r.status for r in found] == ["ok", "skipped", "failed", "failed", "ok", "ok"]
    assert found[0].result_columns == ["trades"] and found[0].row_count == 1 and found[0].message is None
    assert "no_such_column" in found[2].message and found[2].result_columns is None
    assert found[4].result_columns == ["t", "n", "x", "X"] and found[4].row_count == 3
    stored = spark.read.parquet(str(tmp_path / "out" / "same_1")).first()[0]
    assert stored == spark.read.parquet(tables["trades"]).count()
    assert spark.read.parquet(str(tmp_path / "out" / "same_5")).columns == ["t", "n", "x_3", "X_4"]
    assert spark.read.parquet(str(tmp_path / "out" / "months")).columns == ["month", "note", "q", "odd;name"]
    assert spark.table("trades").count() == 3  # the caller's own view is untouched
    spark.catalog.dropTempView("trades")
