"""Analysts' SQL files as reports: run each on stored tables and keep its result as a table."""

from __future__ import annotations

import os
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.session import prepare

STATUS = (
    "position int, file string, status string, result_columns array<string>, row_count bigint, message string"
)
PARALLEL_REPORTS = 4

# Texts and quoted names are kept as they are, and so are planner hints; other comments count as a space.
_PIECES = re.compile(
    r"""(?P<kept>'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | /\*\+.*?\*/)
    | (?P<comment>--[^\n]* | /\*.*?(?:\*/|\Z))
    | (?P<end>;)""",
    re.VERBOSE | re.DOTALL,
)


def live_query(text: str) -> str:
    """The one query of a SQL file, without comments and closing semicolons.

    Queries that are commented out don't count. A file with no query or with
    several raises ``ValueError``.
    """
    queries, start = [""], 0
    for piece in _PIECES.finditer(text):
        queries[-1] += text[start : piece.start()] + (piece["kept"] or " ")
        start = piece.end()
        if piece["end"]:
            queries.append("")
    queries[-1] += text[start:]
    found = [query.strip() for query in queries if query.strip()]
    if len(found) != 1:
        raise ValueError(f"expected one query, found {len(found)}")
    return found[0]


def _storable(result: DataFrame) -> DataFrame:
    """The result as Parquet can hold it: repeated names get their place added, untyped NULLs become text."""
    seen = Counter(name.lower() for name in result.columns)
    names = [name if seen[name.lower()] == 1 else f"{name}_{i}" for i, name in enumerate(result.columns, 1)]
    renamed = result.toDF(*names)
    return renamed.select(
        *[F.col(f"`{n.replace('`', '``')}`").cast("string" if t == "void" else t).alias(n) for n, t in renamed.dtypes]
    )


def run_sql_reports(
    spark: SparkSession, tables: dict[str, str], files: list[str], out_dir: str, folder: str = ""
) -> DataFrame:
    """Run SQL ``files`` on the Parquet ``tables`` (name to path) and report what became of each.

    The result of a file is stored under ``out_dir`` in a table named like the
    file, with its place in the list added where two files share a name. A
    missing file is ``skipped`` and one that can't run is ``failed``, with its
    error text; the others still run. Relative files are looked up in
    ``folder``. The tables are views of a session of their own, so they hide no
    view of the caller, and only queries can run: a report changes no table.
    """
    session = prepare(spark.newSession())
    for name, path in tables.items():
        session.read.parquet(path).createOrReplaceTempView(name)
    stems = Counter(Path(file).stem for file in files)

    def run(position: int, file: str) -> tuple:
        source = Path(folder, file)
        if not source.is_file():
            return position, file, "skipped", None, None, None
        name = source.stem if stems[source.stem] == 1 else f"{source.stem}_{position}"
        try:
            # As a subquery, since commands would act at once.
            result = session.sql(f"SELECT * FROM (\n{live_query(source.read_text(encoding='utf-8'))}\n)")
            target = os.path.join(out_dir, name)
            _storable(result).write.mode("overwrite").parquet(target)
            return position, file, "ok", result.columns, session.read.parquet(target).count(), None
        except Exception as exc:  # one failed report must not stop the others
            return position, file, "failed", None, None, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=PARALLEL_REPORTS) as pool:
        statuses = list(pool.map(run, range(1, len(files) + 1), files))
    return spark.createDataFrame(statuses, STATUS)
