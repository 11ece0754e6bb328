"""Session settings the jobs rely on, and reliable materialisation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that make the plans scale: adaptive execution re-plans joins and
# splits skewed partitions at run time, and partial aggregation is kept on.
SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key even if the rows must then be shuffled once more for an aggregate.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the analyses assume (UTC clock, AQE, skew joins)."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.
    A local-mode session without the setting gets a fresh scratch folder,
    since there the driver's disk is the only disk.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if _is_local(spark):
        folder = tempfile.mkdtemp(prefix="aurum-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a plan must see exactly the same rows twice (for example a
    sampled range partitioning followed by per-partition counts): a
    recomputation after a lost executor would otherwise be free to differ.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work before it.
    A join of two such tables is also a plain shuffle on both sides, which
    adaptive execution can split when one key is frequent. The tables stay in
    the checkpoint folder until its owner clears it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/aurum-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that stores tables, which the session can write and every executor reach.

    It lies under the shared checkpoint folder, like all tables between steps. The
    warehouse (``spark.sql.warehouse.dir``) is by default below the working folder,
    which may be read-only and on a cluster is a folder of the driver's machine.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/aurum-runs/{name}-{uuid.uuid4().hex[:12]}"
