"""Reports that compare sales with each other: first and final figures, promoted and other days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kedai.functions.dates import utc_day
from kedai.operators.joins import bounded_broadcast, expand_days
from kedai.operators.rows import partition_by
from kedai.plans import cleaning, pricing, staging
from kedai.sources import tables

#: Days after a sale day whose loads no longer count as its first report.
FIRST_REPORT_DAYS = 2


def restated_sales(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Lines, units and revenue of each sale day as first reported, and from all lines.

    The first report of a day only knows lines that landed before the second midnight after it. As
    all lines of a cleaned order have one date, an order can only report on days that one of its
    lines names: each order is cleaned once for every such day, with the lines known by then, and
    once with all of them.
    """
    # Lines of an order with one date, as most are, have two states.
    n_states = 2 * lines.count()
    known = partition_by(lines.where("order_id is not null"), "order_id", n_states)
    days = F.collect_set("sales_date").over(Window.partitionBy("order_id"))
    states = known.withColumn("_days", days).withColumn("_day", F.explode(F.concat("_days", F.array(F.lit(None).cast("date")))))
    states = states.where(F.col("_day").isNull() | (F.datediff(utc_day(F.col("landed_at")), F.col("_day")) < FIRST_REPORT_DAYS))
    cleaned = cleaning.clean_orders_isolate_by(states, "_day", n_states).where("_day is null or _day = sales_date")
    priced = pricing.attach_versions(cleaned, menu, ("_day",))

    def measures(prefix, of):
        revenue = F.coalesce(F.col("price") * F.col("quantity"), F.lit(0))
        return [F.count_if(of).alias(f"{prefix}_lines"),
                F.coalesce(F.sum(F.when(of, F.col("quantity"))), F.lit(0)).alias(f"{prefix}_quantity"),
                F.coalesce(F.sum(F.when(of, revenue)), F.lit(0)).alias(f"{prefix}_revenue")]

    per_day = priced.groupBy("sales_date").agg(*measures("first", F.col("_day").isNotNull()), *measures("final", F.col("_day").isNull()))
    return per_day.select("sales_date", *(f"{p}_{c}" for c in ("lines", "quantity", "revenue") for p in ("first", "final")),
                          (F.col("final_revenue") - F.col("first_revenue")).alias("revenue_change"))


def daily_sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale day's revenue after the next morning's load, and its final value."""
    menu = staging.staged_menu(cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir)))
    return restated_sales(tables.order_lines(spark, tables_dir), menu)


def uplift_per_item(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Units per promoted day of each item, against its average on the same weekdays without promotion.

    Days without sales count, but need no rows: how many days of a weekday an item's span holds, and
    how many of them are promoted, follows from running counts over the calendar. ``lines`` are
    cleaned order lines, ``promotions`` cleaned ranges.
    """
    promoted = expand_days(promotions, "start_date", "end_date").select("day").distinct()
    weekday = F.weekday("day")
    running = promoted.select("day", F.row_number().over(Window.partitionBy(weekday).orderBy("day")).alias("n"))
    running = running.select("day", "n", F.lead("day").over(Window.partitionBy(weekday).orderBy("day")).alias("next"))

    sold = lines.join(bounded_broadcast(promoted), F.col("sales_date") == F.col("day"), "left")
    units = sold.groupBy("menu_id", F.weekday("sales_date").alias("weekday")).agg(
        F.min("sales_date").alias("first"), F.max("sales_date").alias("last"),
        F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("quantity"))), F.lit(0)).alias("promo_units"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("quantity"))), F.lit(0)).alias("base_units"))
    items = units.groupBy("menu_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    # The last day of each weekday in an item's span, and the one before the span.
    spans = items.select("menu_id", "first", "last", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))

    def latest(day):
        return F.date_sub(day, F.pmod(F.weekday(day) - F.col("weekday"), F.lit(7)).cast("int"))

    spans = spans.select("menu_id", "weekday", latest(F.col("last")).alias("to"), latest(F.date_sub("first", 1)).alias("after"))
    counts = running.select(F.weekday("day").alias("_weekday"), F.col("day").alias("_from"), F.col("next").alias("_next"), "n")

    def promoted_until(spans, day, name):
        holds = (F.col("weekday") == F.col("_weekday")) & (F.col(day) >= F.col("_from")) & (F.col("_next").isNull() | (F.col(day) < F.col("_next")))
        return spans.join(bounded_broadcast(counts), holds, "left").select(*spans.columns, F.coalesce("n", F.lit(0)).alias(name))

    spans = promoted_until(promoted_until(spans, "to", "n_to"), "after", "n_after")
    days = spans.select("menu_id", "weekday", (F.col("n_to") - F.col("n_after")).cast("bigint").alias("promo_days"),
                        (F.datediff("to", "after") / 7).cast("bigint").alias("all_days"))
    per_weekday = days.join(units.drop("first", "last"), ["menu_id", "weekday"], "left").select(
        "menu_id", "promo_days", (F.col("all_days") - F.col("promo_days")).alias("base_days"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("promo_units", "base_units")))
    compared = F.col("base_days") > 0
    base = F.when(compared, F.col("promo_days") * F.col("base_units") / F.col("base_days"))
    sums = per_weekday.groupBy("menu_id").agg(
        F.coalesce(F.sum(F.when(compared, F.col("promo_days"))), F.lit(0)).alias("promo_days"),
        F.sum(F.when(compared, F.col("promo_units"))).alias("promo_units"), F.sum(base).alias("base_units"))
    some = F.col("promo_days") > 0
    rates = sums.select("menu_id", "promo_days", F.when(some, F.col("promo_units") / F.col("promo_days")).alias("promo_units_per_day"),
                        F.when(some, F.col("base_units") / F.col("promo_days")).alias("base_units_per_day"))
    return rates.withColumn("uplift_ratio", F.when(F.col("base_units_per_day") != 0, F.col("promo_units_per_day") / F.col("base_units_per_day")))


def promotion_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per day inside promotions against the same weekdays outside them, per menu item."""
    lines = cleaning.clean_orders_isolate(tables.order_lines(spark, tables_dir))
    return uplift_per_item(lines.select("menu_id", "quantity", "sales_date"), cleaning.clean_promotions(tables.promotions(spark, tables_dir)))
