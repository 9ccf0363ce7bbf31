"""Landed sales and passenger tables, read with declared schemas.

Each loader takes the folder holding the landed tables and returns a lazy
DataFrame. Only the columns a query selects are read (Parquet column pruning),
and filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai import schemas
from kedai.functions.dates import parse_sales_date


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a scan over the cluster's cores when it arrives in fewer splits.

    A table stored as one large row group is read by a single task; spreading it
    on its unique position column lets the per-row typing run in parallel. A table
    already read in at least as many splits as there are cores is left alone, so
    large tables never pay the extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def raw_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.schema(schemas.RAW_ORDER_LINES).parquet(_path(tables_dir, "order_lines"))
    return spread(raw, "line_no")


def conform_order_lines(raw: DataFrame) -> DataFrame:
    """Type landed order lines: parse text sale dates in both source forms.

    Rows are neither dropped nor merged; unparsable dates become NULL.
    """
    return raw.select(
        F.col("line_no").cast("bigint"), F.col("landed_at").cast("timestamp"),
        F.col("order_id").cast("bigint"), F.col("menu_id").cast("bigint"),
        F.col("quantity").cast("bigint"),
        parse_sales_date(F.col("sales_date").cast("string")).alias("sales_date"))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines (line_no, landed_at, order_id, menu_id, quantity, sales_date)."""
    return conform_order_lines(raw_order_lines(spark, tables_dir))


def menu_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MENU_PRICES).parquet(_path(tables_dir, "menu_prices"))


def promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PROMOTIONS).parquet(_path(tables_dir, "promotions"))


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PASSENGERS).parquet(_path(tables_dir, "passengers"))


def sheet_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SHEET_GRIDS).parquet(_path(tables_dir, "sheet_grids"))
