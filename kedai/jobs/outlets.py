"""Daily sales of every outlet, from the workbooks in which outlets keep their own sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from kedai import schemas as S
from kedai.jobs.ingest import SOURCE_KINDS
from kedai.operators.upsert import merge
from kedai.plans import cleaning, pricing, staging
from kedai.session import new_job_dir
from kedai.sinks.staging import StagingTable
from kedai.sources import sheets, tables

OUTLET = "spreadsheet_key"
SHEETS = {"order": ("Order", sheets.ORDER_SHEET), "menu": ("Menu", sheets.MENU_SHEET),
          "promotion": ("Promotion", sheets.PROMOTION_SHEET)}


def latest_reads(grids: DataFrame) -> DataFrame:
    """The newest successful read of each workbook's sheets, by time, then by fetch.

    Only keys and times are grouped; payloads stay where they are until one read per sheet is left.
    """
    ok = grids.filter(F.col("http_status") == 200)
    newest = ok.groupBy(OUTLET, "sheet_name").agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    return ok.join(newest.select("fetch_id"), "fetch_id", "left_semi")


def outlet_tables(spark: SparkSession, tables_dir: str, source: str = "sheets") -> dict[str, DataFrame]:
    """Typed order, menu and promotion rows of every outlet, with ``line_no`` as their order there.

    'sheets' reads each outlet's latest sheets. 'files' reads the landed tables, which are those of
    one outlet without a key. Unknown source kinds are rejected before anything is read.
    """
    if source not in SOURCE_KINDS:
        raise ValueError(f"unknown source kind {source!r}; expected one of {SOURCE_KINDS}")
    if source == "sheets":
        newest = latest_reads(tables.sheet_grids(spark, tables_dir))
        return {name: sheets.typed_rows(newest, sheet, layout, (OUTLET,)).withColumn("line_no", F.col("row_no").cast("bigint"))
                for name, (sheet, layout) in SHEETS.items()}
    if source == "files":
        loaded = {"order": tables.order_lines(spark, tables_dir), "menu": tables.menu_prices(spark, tables_dir),
                  "promotion": tables.promotions(spark, tables_dir)}
        return {name: df.withColumn(OUTLET, F.lit("")) for name, df in loaded.items()}
    raise ValueError("source kind 'database' needs a JDBC connection; see read_jdbc_table")


class OutletStaging:
    """Staged orders, menu versions and promotions of all outlets, each row with its outlet's key."""

    def __init__(self, spark: SparkSession, root: str):
        def table(name, schema, columns, part_of=None):
            fields = [T.StructField(OUTLET, T.StringType())] + [f for f in schema.fields if f.name in columns]
            return StagingTable(spark, f"{root.rstrip('/')}/{name}", T.StructType(fields), part_of)

        self.tables = {
            "order": table("orders", S.ORDER_LINES, S.ORDER_COLUMNS, lambda: F.date_format(F.col("sales_date"), "yyyy-MM")),
            "menu": table("menu", S.MENU_PRICES, S.MENU_COLUMNS),
            "promotion": table("promotions", S.PROMOTIONS, S.PROMOTION_COLUMNS),
        }
        for t in self.tables.values():
            t.create_if_absent()

    def upsert(self, name: str, batch: DataFrame) -> None:
        """Merges a cleaned batch; equal ids of different outlets are different rows."""
        keys, values = {"order": (S.ORDER_STAGING_KEY, staging.ORDER_VALUES), "menu": (S.MENU_STAGING_KEY, staging.MENU_VALUES),
                        "promotion": (S.PROMOTION_STAGING_KEY, staging.PROMOTION_VALUES)}[name]
        self.tables[name].commit_merge(
            batch, lambda target, rows, _: merge(target, rows, [OUTLET, *keys], values, "line_no"), id_col=None)

    def current(self) -> list[DataFrame]:
        return [t.current() for t in self.tables.values()]


def outlet_daily_sales(transactions: DataFrame) -> DataFrame:
    """Revenue, cost and units per outlet and sale day of priced lines."""
    return transactions.groupBy(OUTLET, "sales_date").agg(
        F.sum("total_price_befdisc").alias("gross_revenue"), F.sum("total_price_afdisc").cast("decimal(38,3)").alias("net_revenue"),
        F.sum("total_cogs").alias("total_cogs"), F.sum("quantity").alias("total_quantity"))


def outlet_sales_refresh(spark: SparkSession, tables_dir: str, source: str = "sheets", root: str | None = None) -> DataFrame:
    """Every outlet's source rows to its daily sales: cleaned, staged and priced, outlets kept apart.

    A rerun with the same inputs leaves the staging tables below ``root`` as they are.
    """
    loaded = outlet_tables(spark, tables_dir, source)
    staged = OutletStaging(spark, root or new_job_dir(spark, "outlets"))
    staged.upsert("order", cleaning.clean_orders_isolate_by(loaded["order"], OUTLET))
    staged.upsert("menu", cleaning.clean_menu_isolate(loaded["menu"], [OUTLET]))
    staged.upsert("promotion", cleaning.clean_promotions(loaded["promotion"], [OUTLET]))
    return outlet_daily_sales(pricing.daily_sales_transaction(*staged.current(), by=[OUTLET]))
