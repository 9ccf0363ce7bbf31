"""Headered CSV files and JSON record files.

CSV lines keep their source order as an explicit ``seq`` column: each file's
position in the given list, then the split of the file a task read, then the
row's place inside that split. Split offsets come from a tiny per-split count
table, so positions are exact without a single-task sort.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


def read_csv_in_order(spark: SparkSession, paths: Sequence[str], schema: StructType,
                      seq_col: str = "seq") -> DataFrame:
    """Read headered CSV files in list order with a declared schema, adding 1-based ``seq``."""
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in paths]
    if len(set(names)) != len(names):
        raise ValueError("file names must be unique to keep their order")
    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(list(paths))
           .select("*", F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mono")))
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    splits = splits.withColumn("_place", order[F.col("_file")]).where("_place is not null")
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_place", "_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = raw.join(F.broadcast(splits.select("_file", "_block", "_off", "_first")), ["_file", "_block"])
    seq = (F.col("_off") + F.col("_mono") - F.col("_first") + 1).cast("bigint")
    return out.select(seq.alias(seq_col), *schema.fieldNames())


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, every column present, NULL written as null, dates as year-month-day."""
    (df.write.mode("overwrite").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, order_col: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of ``order_col``.

    Rows outside [lower, upper] still land in the first or last range, so no row
    is dropped; ``order_col`` is kept as the explicit order since the database
    returns rows in no defined order.
    """
    df = spark.read.jdbc(url, table, column=order_col, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*columns) if columns else df
