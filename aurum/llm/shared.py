"""Stored intermediate tables and connected components, used by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.session import stored


ROWS_AT_ONCE = 500


def texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of a table of texts, to be sent to Python a few hundred rows at a time.

    Spark's default of 10,000 rows suits numbers. With long texts one batch
    would take a large part of an executor's memory, several times over.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
    return docs.select(*columns)


def finite_vector(name: str) -> Column:
    """Whether a vector is neither NULL nor holds NULL or non-finite components."""
    return F.coalesce(
        F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


LARGEST = 1 << 24  # keeps squared distances of vectors with up to 8,000 components within 64 bits


def scaled_vector(name: str, scale: int) -> Column:
    """Integers floor(``scale`` * x) of a finite vector's components, within 2^24 either way."""
    return F.transform(
        name,
        lambda x: F.greatest(
            F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)
        ).cast("int"),
    )


def _hashed(name: str) -> Column:
    return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked nodes: ``links(a, b)`` long ids in, ``(node, root)`` out.

    Only nodes with at least one link to another node are returned. In each
    pass every node hooks onto its neighbour (or itself) that comes first in a
    hashed order, and the links are rewritten between the chosen nodes. The
    hashed order halves long chains on average, so the number of passes grows
    with the logarithm of the longest chain. Rows with a NULL end are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    hooks = []
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        hook = stored(
            ends.groupBy("node")
            .agg(F.min(_hashed("other")).alias("first"))
            .select("node", F.least(F.col("first"), _hashed("node"))["id"].alias("root"))
        )
        hooks.append(hook)
        left = hook.select(F.col("node").alias("a"), F.col("root").alias("x"))
        right = hook.select(F.col("node").alias("b"), F.col("root").alias("y"))
        edges = stored(
            edges.join(left, "a")
            .join(right, "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = hooks.pop()
    while hooks:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = stored(hooks.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
    return found
