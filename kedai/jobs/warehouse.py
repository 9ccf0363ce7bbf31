"""The sales warehouse: staging tables and marts that other sessions read by name."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai.jobs.marts import publish
from kedai.jobs.staging import (STAGED_MENU, STAGED_ORDERS, STAGED_PROMOTIONS, menu_merge, order_merge,
                                promotion_merge)
from kedai.plans import cleaning, pricing, staging
from kedai.session import new_job_dir
from kedai.sinks.catalog import CatalogTable, create_database
from kedai.sources import tables

STAGING_TABLES = {"order_staging": STAGED_ORDERS, "menu_staging": STAGED_MENU, "promotion_staging": STAGED_PROMOTIONS}
MARTS = ["daily_sales_transaction", "daily_sales_trend", "weekly_sales_trend", "month_to_date_sales"]


def database_of(tables_dir: str) -> str:
    """A database name that is the same for every run over the same folder."""
    return f"sales_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def staging_tables(spark: SparkSession, database: str) -> dict[str, CatalogTable]:
    return {name: CatalogTable(spark, database, name, schema) for name, schema in STAGING_TABLES.items()}


def cleaned_batches(spark: SparkSession, tables_dir: str) -> list[tuple]:
    """(table, batch, merge) of each upsert: two runs of order lines, then menu versions and promotions."""
    first, second = staging.order_runs(tables.order_lines(spark, tables_dir))
    menu = cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir))
    promotions = cleaning.clean_promotions(tables.promotions(spark, tables_dir))
    return [("order_staging", first, order_merge("line_no")), ("order_staging", second, order_merge("line_no")),
            ("menu_staging", menu, menu_merge), ("promotion_staging", promotions, promotion_merge)]


def create_staging_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Create the staging database and its typed tables where absent, and fill those that were.

    A new table starts with the cleaned rows of the landed tables; an existing one is left untouched.
    Returns each table's name, whether this call created it, and its rows.
    """
    database = database or database_of(tables_dir)
    create_database(spark, database)
    staged = staging_tables(spark, database)
    created = {name: table.create_if_absent() for name, table in staged.items()}
    for name, batch, merge in cleaned_batches(spark, tables_dir):
        if created[name]:
            staged[name].upsert(batch, merge)
    rows = [(name, created[name], table.current().count()) for name, table in staged.items()]
    return spark.createDataFrame(rows, "table_name string, created boolean, n_rows bigint")


def describe_relations(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Every column of the named tables and views, with its type, and their rows and NULLs."""
    result = None
    for name in names:
        relation = spark.table(f"`{database}`.`{name}`")
        kind = "view" if spark.catalog.getTable(f"`{database}`.`{name}`").tableType == "VIEW" else "table"
        counts = relation.agg(F.count("*").alias("n_rows"), *(F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(relation.columns)))
        columns = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     (F.col("n_rows") - F.col(f"n{i}")).alias("n_null")) for i, f in enumerate(relation.schema)))
        described = counts.select("n_rows", F.explode(columns).alias("c")).select(
            F.lit(name).alias("relation_name"), F.lit(kind).alias("relation_kind"), "c.position", "c.column_name", "c.data_type", "n_rows", "c.n_null")
        result = described if result is None else result.union(described)
    return result


def warehouse_catalog(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Stage the landed tables, publish the marts, and list all columns as another session sees them.

    Staging tables that exist stay in place and take the same upserts again, which changes nothing.
    """
    database = database or database_of(tables_dir)
    create_database(spark, database)
    staged = staging_tables(spark, database)
    for table in staged.values():
        table.create_if_absent()
    for name, batch, merge in cleaned_batches(spark, tables_dir):
        staged[name].upsert(batch, merge)
    transactions = pricing.daily_sales_transaction(*(table.current() for table in staged.values()))
    publish(spark, transactions, new_job_dir(spark, "marts"), database)
    return describe_relations(spark.newSession(), database, [*STAGING_TABLES, *MARTS])
