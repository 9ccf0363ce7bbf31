"""Typing and cleaning jobs over the landed sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai import schemas as S
from kedai.operators import rows
from kedai.plans import cleaning
from kedai.sources import tables


def conform_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines with text sale dates parsed; nothing dropped."""
    return tables.order_lines(spark, tables_dir)


def clean_orders_isolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default order cleaning: last line per (order, item), invalid rows dropped, dates aligned."""
    return cleaning.clean_orders_isolate(tables.order_lines(spark, tables_dir))


def clean_menu_isolate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default menu cleaning: last of repeated versions, incomplete or negative rows dropped."""
    return cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir))


def clean_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion cleaning: last row per date range, incomplete or negative rows dropped."""
    return cleaning.clean_promotions(tables.promotions(spark, tables_dir))


def clean_orders_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputing order cleaning: median quantity, dates filled within an order, invalid rows dropped."""
    return cleaning.clean_orders_fill(tables.order_lines(spark, tables_dir))


def clean_menu_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputing menu cleaning: median price and cost, dates carried forward, invalid rows dropped."""
    return cleaning.clean_menu_fill(tables.menu_prices(spark, tables_dir))


def dedup_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First (smallest line_no) of order rows equal in every data column."""
    lines = tables.order_lines(spark, tables_dir)
    return rows.keep_first_of_equal(lines, S.ORDER_COLUMNS, "line_no")


def cleaning_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each default cleaning step of each sales table.

    One lazy plan: a union of one count per step, so shared prefixes of the
    step chain can reuse their shuffles.
    """
    lines = tables.order_lines(spark, tables_dir)
    plans = [
        ("order", lines.select(*cleaning.ORDER_OUT), cleaning.order_steps_isolate(lines.count())),
        ("menu", tables.menu_prices(spark, tables_dir).select(*cleaning.MENU_OUT),
         cleaning.menu_steps_isolate()),
        ("promotion", tables.promotions(spark, tables_dir).select(*cleaning.PROMO_OUT),
         cleaning.promotion_steps()),
    ]
    parts = []
    for table, df, steps in plans:
        cur = df
        named = [("input", None)] + list(steps)
        for no, (name, step) in enumerate(named):
            if step is not None:
                cur = step(cur)
            parts.append(cur.agg(F.count(F.lit(1)).alias("rows_out")).select(
                F.lit(table).alias("table_name"), F.lit(no).cast("int").alias("step_no"),
                F.lit(name).alias("step_name"), "rows_out"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
