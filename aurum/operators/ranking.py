"""Global ranking and equal-sized tiles without a single-partition window.

``F.ntile(n).over(Window.orderBy(...))`` moves every row to one task.  Here
rows are range-partitioned on the full sort key (sampled bounds, so a large
tie on the measure is still split by the tie-breaking columns), sorted
within partitions and numbered in order.  Per-partition counts give each
partition's offset, which turns the local number into an exact global rank.
The numbered rows are checkpointed first, so a recomputation after a lost
executor cannot move rows between partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank following ``order``, which must be a total order.

    Every row gets a distinct rank.  ``partitions`` defaults to the session's
    shuffle partition count.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered)
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .withColumn("_total", F.sum("_rows").over(Window.partitionBy()))
        .select("_part", "_offset", "_total")
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1))
        .withColumnRenamed("_total", f"{rank_col}_of")
        .drop("_mid", "_part", "_local", "_offset")
    )


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """NTILE semantics: the first ``n mod tiles`` tiles hold one extra row."""
    base = F.floor(n / F.lit(tiles))
    extra = n - base * F.lit(tiles)
    cut = extra * (base + F.lit(1))
    in_big = F.floor((rank - F.lit(1)) / (base + F.lit(1))) + F.lit(1)
    in_small = extra + F.floor((rank - cut - F.lit(1)) / base) + F.lit(1)
    return F.when(rank <= cut, in_big).otherwise(in_small).cast("int")


def assign_tiles(
    df: DataFrame, order: list[Column], tiles: int = 5, tile_col: str = "tile"
) -> DataFrame:
    """Split rows into ``tiles`` equal groups by ``order`` (a total order)."""
    ranked = global_rank(df, order, rank_col="_rank")
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_rank"), F.col("_rank_of"), tiles)).drop(
        "_rank", "_rank_of"
    )


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` with their rank.

    Spark plans the window with a per-partition group limit before the
    shuffle, so each group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
