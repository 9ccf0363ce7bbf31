"""Sales mart jobs over the landed order, menu and promotion tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kedai.operators.joins import BROADCAST_MAX_ROWS, rows_at_most
from kedai.plans import cleaning, marts, pricing, staging
from kedai.sources import tables


def staged_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Staged orders (two runs), staged menu and staged promotions."""
    lines = tables.order_lines(spark, tables_dir)
    orders = staging.staged_orders_two_runs(lines)
    menu = staging.staged_menu(cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir)))
    promos = staging.staged_promotions(cleaning.clean_promotions(tables.promotions(spark, tables_dir)))
    return orders, menu, promos


def dimension_bounds(spark: SparkSession, tables_dir: str) -> tuple[bool, bool]:
    """Whether the staged menu and the promotion days are provably small enough to broadcast.

    Staged menu rows never outnumber the landed menu rows, and staged promotion days
    never outnumber the days of all landed ranges, so both are bounded from the raw
    tables with one cheap pass each.
    """
    menu_small = rows_at_most(tables.menu_prices(spark, tables_dir).select("line_no"))
    p = tables.promotions(spark, tables_dir).filter(F.col("start_date") <= F.col("end_date"))
    days = p.agg(F.coalesce(F.sum(F.datediff("end_date", "start_date") + 1), F.lit(0))).first()[0]
    return menu_small, days <= BROADCAST_MAX_ROWS


def daily_sales_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced and discounted staged order lines."""
    return pricing.daily_sales_transaction(*staged_tables(spark, tables_dir), *dimension_bounds(spark, tables_dir))


def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, discount and profit per sale day."""
    return marts.daily_sales_trend(daily_sales_transaction(spark, tables_dir))


def weekly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales measures per Monday-based week number, equal numbers of different years merged."""
    return marts.weekly_sales_trend(daily_sales_transaction(spark, tables_dir))


def weekly_sales_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales measures per (year of the week's Monday, week number)."""
    return marts.weekly_sales_trend_by_year(daily_sales_transaction(spark, tables_dir))


def month_to_date_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales measures per calendar year and month (plain monthly totals)."""
    return marts.month_to_date_sales(daily_sales_transaction(spark, tables_dir))


def running_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date running revenue and units for each sale day."""
    return marts.running_month_to_date(daily_sales_trend(spark, tables_dir))


def brand_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, units and discount per (sale day, brand); unpriced lines form a NULL brand."""
    tx = daily_sales_transaction(spark, tables_dir)
    return tx.groupBy("sales_date", "brand").agg(
        F.sum("total_price_befdisc").alias("gross_revenue"),
        F.sum("total_price_afdisc").alias("net_revenue"),
        F.sum("total_cogs").alias("total_cogs"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("disc_value").alias("total_discount"))


def brand_monthly_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross and net profit margin per (calendar year, month, brand) of priced lines."""
    from kedai.functions.money import margin_pct
    tx = daily_sales_transaction(spark, tables_dir).filter(F.col("brand").isNotNull())
    g = tx.groupBy(F.year("sales_date").cast("int").alias("Year"),
                   F.month("sales_date").cast("int").alias("Month"), "brand").agg(
        F.sum("total_price_befdisc").alias("gross_revenue"),
        F.sum("total_price_afdisc").alias("net_revenue"),
        F.sum("total_cogs").alias("total_cogs"))
    return g.select("*", margin_pct(F.col("gross_revenue"), F.col("total_cogs")).alias("margin_befdisc"),
                    margin_pct(F.col("net_revenue"), F.col("total_cogs")).alias("margin_afdisc"))


def menu_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime lines, units, revenue and cost per menu item of the priced lines."""
    tx = daily_sales_transaction(spark, tables_dir)
    return tx.groupBy("menu_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("quantity").alias("total_quantity"),
        F.sum("total_price_befdisc").alias("gross_revenue"),
        F.sum("total_price_afdisc").alias("net_revenue"), F.sum("total_cogs").alias("total_cogs"))


def top_items_per_month(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest gross revenue per calendar month.

    The rank window is partitioned by month over per-item sums, so a task holds at
    most one month's items; Spark inserts a per-task top-k before the shuffle.
    """
    tx = daily_sales_transaction(spark, tables_dir).filter(F.col("total_price_befdisc").isNotNull())
    g = tx.groupBy(F.year("sales_date").cast("int").alias("Year"),
                   F.month("sales_date").cast("int").alias("Month"), "menu_id").agg(
        F.sum("total_price_befdisc").alias("gross_revenue"))
    w = Window.partitionBy("Year", "Month").orderBy(F.desc("gross_revenue"), F.asc("menu_id"))
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("Year", "Month", "rank", "menu_id", "gross_revenue")


def weekly_brand_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, units, discount and margins per (week year, Monday-based week, brand).

    Weeks are kept apart by the year of their Monday; unpriced lines form a NULL brand.
    """
    from kedai.functions.dates import week_number, week_year
    from kedai.functions.money import margin_pct
    tx = daily_sales_transaction(spark, tables_dir)
    g = tx.groupBy(week_year(F.col("sales_date")).alias("week_year"), week_number(F.col("sales_date")).alias("week"),
                   "brand").agg(
        F.sum("total_price_befdisc").alias("gross_revenue"), F.sum("total_price_afdisc").alias("net_revenue"),
        F.sum("total_cogs").alias("total_cogs"), F.sum("quantity").alias("total_quantity"),
        F.sum("disc_value").alias("total_discount"))
    return g.select("*", margin_pct(F.col("gross_revenue"), F.col("total_cogs")).alias("margin_befdisc"),
                    margin_pct(F.col("net_revenue"), F.col("total_cogs")).alias("margin_afdisc"))
