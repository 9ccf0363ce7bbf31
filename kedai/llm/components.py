"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import ensure_checkpoint_dir, new_job_dir


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the checkpoints and shuffle files that no step needs any more.

    It does so only when the driver's garbage is collected, which a mostly idle driver rarely
    does by itself; a job of many steps would hold the files of all of them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Has Spark delete the shuffle files of queries made in the block as soon as they end, not at some later collection."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpointed(rows: DataFrame) -> DataFrame:
    """A checkpoint of ``rows`` in the shared folder, which keeps no shuffle files."""
    with _freeing_shuffles(rows.sparkSession):
        return rows.select("*").checkpoint()


def write_compressed(rows: DataFrame, folder: str) -> None:
    """Writes ``rows`` as compressed files and keeps no shuffle files."""
    with _freeing_shuffles(rows.sparkSession):
        rows.select("*").write.option("compression", "zstd").parquet(folder)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as a compressed table in the shared folder, which is deleted at the end of the block."""
    spark = rows.sparkSession
    folder = new_job_dir(spark, "rows")
    write_compressed(rows, f"{folder}/table")
    try:
        yield spark.read.schema(rows.schema).parquet(f"{folder}/table")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _low(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return _low(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _low(moved.union(lowest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, directly or through others.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Nodes without links, and links
    of a node to itself, give no row. Every round is cut off by a checkpoint in the shared folder,
    so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars, before = checkpointed(_low(links)), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = state
        stars = checkpointed(_small_star(_large_star(stars)))
        release_shuffles(links.sparkSession)
