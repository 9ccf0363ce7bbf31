"""Daily, weekly and monthly sales marts over the priced order lines.

With G, N, C and U the sums of revenue before discount, revenue after discount,
cost and units: profit = G - C (or N - C), average price = G / U (or N / U) and
margin = (G - C) / G x 100 (or (N - C) / N x 100). Ratios are doubles and NULL on
a zero or NULL divisor. The discount total sums per-unit discounts without
multiplying by quantity, as the published marts do.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from kedai.functions.dates import week_number, week_year
from kedai.functions.money import margin_pct, safe_ratio


def _measures(gross: str, cogs: str, discount: str, net_profit: str) -> list[Column]:
    G, N, C, U = F.col("_G"), F.col("_N"), F.col("_C"), F.col("_U")
    return [
        G.alias(gross), U.alias("total_quantity"), C.alias(cogs),
        (G - C).alias("total_profit_befdisc"),
        safe_ratio(G, U).alias("avg_price_per_item_befdisc"),
        margin_pct(G, C).alias("avg_profit_margin_befdisc"),
        F.col("_D").alias(discount),
        N.alias("total_price_afdisc"),
        (N - C).cast("decimal(38,3)").alias(net_profit),
        safe_ratio(N, U).alias("avg_price_per_item_afdisc"),
        margin_pct(N, C).alias("avg_profit_margin_afdisc"),
    ]


def sales_trend(tx: DataFrame, keys: Sequence[Column], gross: str, cogs: str,
                discount: str, net_profit: str) -> DataFrame:
    """Group priced lines by ``keys`` and compute the eleven sales measures."""
    sums = tx.groupBy(*keys).agg(
        F.sum("total_price_befdisc").alias("_G"), F.sum("total_price_afdisc").alias("_N"),
        F.sum("total_cogs").alias("_C"), F.sum("quantity").alias("_U"),
        F.sum("disc_value").alias("_D"))
    key_names = [c for c in sums.columns if not c.startswith("_")]
    return sums.select(*key_names, *_measures(gross, cogs, discount, net_profit)).orderBy(*key_names)


def daily_sales_trend(tx: DataFrame) -> DataFrame:
    return sales_trend(tx, [F.col("sales_date")], "gross_revenue_daily", "total_cogs_daily",
                       "total_discount_daily", "net_profit_daily")


def weekly_sales_trend(tx: DataFrame) -> DataFrame:
    """Per Monday-based week number; the same number in different years merges."""
    return sales_trend(tx, [week_number(F.col("sales_date")).alias("week")],
                       "gross_revenue_weekly", "total_cogs_weekly", "total_discount", "net_profit_weekly")


def weekly_sales_trend_by_year(tx: DataFrame) -> DataFrame:
    """Per (year of the week's Monday, week number)."""
    return sales_trend(tx, [week_year(F.col("sales_date")).alias("week_year"),
                            week_number(F.col("sales_date")).alias("week")],
                       "gross_revenue_weekly", "total_cogs_weekly", "total_discount", "net_profit_weekly")


def month_to_date_sales(tx: DataFrame) -> DataFrame:
    """Plain monthly totals per calendar year and month (not running totals)."""
    return sales_trend(tx, [F.year("sales_date").cast("int").alias("Year"),
                            F.month("sales_date").cast("int").alias("Month")],
                       "gross_revenue_monthly", "total_cogs_monthly", "total_discount", "net_profit_monthly")


def running_month_to_date(daily: DataFrame) -> DataFrame:
    """True month-to-date running sums over the daily mart.

    The window is partitioned by calendar month, so each month is summed apart.
    """
    w = (Window.partitionBy(F.year("sales_date"), F.month("sales_date")).orderBy("sales_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "sales_date",
        F.sum("gross_revenue_daily").over(w).alias("mtd_gross_revenue"),
        F.sum("total_price_afdisc").over(w).cast("decimal(38,3)").alias("mtd_net_revenue"),
        F.sum("total_quantity").over(w).alias("mtd_quantity"))
