"""Reports over cleaned lines, staged menu versions and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kedai.functions.dates import utc_day
from kedai.functions.money import MONEY, cap_binds, capped_discount
from kedai.functions.text import normal_name
from kedai.operators.intervals import day_calendar, merged_periods, overlapping_pairs
from kedai.operators.joins import bounded_broadcast, expand_days, interval_join
from kedai.plans import cleaning, pricing, staging
from kedai.sources import tables


def _staged_menu(spark, tables_dir):
    return staging.staged_menu(cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir)))


def _clean_lines(spark, tables_dir):
    return cleaning.clean_orders_isolate(tables.order_lines(spark, tables_dir))


def _clean_promotions(spark, tables_dir):
    return cleaning.clean_promotions(tables.promotions(spark, tables_dir))


def asof_price_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned line with the staged price version in force on its sale day."""
    j = pricing.attach_versions(_clean_lines(spark, tables_dir), _staged_menu(spark, tables_dir))
    return j.select("line_no", "order_id", "menu_id", "sales_date", "effective_date", "price", "cogs")


def promotion_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned line paired with every cleaned promotion covering its sale day."""
    lines = _clean_lines(spark, tables_dir).select("line_no", "sales_date")
    promos = _clean_promotions(spark, tables_dir).select(
        F.col("line_no").alias("promo_line_no"), "id", "start_date", "end_date", "disc_value", "max_disc")
    j = interval_join(lines, promos, "sales_date", "start_date", "end_date",
                      ["promo_line_no", "id", "disc_value", "max_disc"])
    return j.select("line_no", "sales_date", "promo_line_no", "id", "disc_value", "max_disc")


def unpriced_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines without a price version: unknown item, or sold before the first version."""
    menu = _staged_menu(spark, tables_dir)
    j = pricing.attach_versions(_clean_lines(spark, tables_dir), menu).filter(F.col("effective_date").isNull())
    known = bounded_broadcast(menu.select(F.col("menu_id").alias("_known")).distinct())
    j = j.join(known, F.col("menu_id") == F.col("_known"), "left")
    reason = F.when(F.col("_known").isNull(), "unknown_item").otherwise("before_first_version")
    return j.select("line_no", "order_id", "menu_id", "sales_date", reason.alias("reason"))


def order_basket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned order: date, lines, units, priced basket value and unpriced lines."""
    j = pricing.attach_versions(_clean_lines(spark, tables_dir), _staged_menu(spark, tables_dir))
    return j.groupBy("order_id").agg(
        F.min("sales_date").alias("sales_date"),
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("basket_value"),
        F.count_if(F.col("price").isNull()).cast("int").alias("n_unpriced"))


class ForeignKeyViolation(ValueError):
    """Raised by a strict foreign-key check that found orphan lines."""


def orphan_lines(lines: DataFrame, menu: DataFrame, strict: bool = False) -> DataFrame:
    """Lines whose menu_id equals no menu row's menu_id (a later-dated version still counts).

    Report only, unless ``strict``: then any orphan raises ForeignKeyViolation, so a
    caller can refuse to stage the batch.
    """
    menu_ids = bounded_broadcast(menu.select("menu_id").distinct())
    orphans = lines.join(menu_ids, "menu_id", "left_anti").select("line_no", "order_id", "menu_id")
    if strict and not orphans.isEmpty():
        raise ForeignKeyViolation("order lines reference menu items that are not staged")
    return orphans


def orphan_order_items(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Cleaned lines whose item has no staged menu version at all."""
    return orphan_lines(_clean_lines(spark, tables_dir), _staged_menu(spark, tables_dir), strict)


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged version with the item's previous version and the price change."""
    m = _staged_menu(spark, tables_dir).filter(F.col("effective_date").isNotNull())
    w = Window.partitionBy("menu_id").orderBy("effective_date")
    m = m.select("menu_id", "effective_date", "price",
                 F.lag("effective_date").over(w).alias("prev_effective_date"),
                 F.lag("price").over(w).alias("prev_price"))
    change = F.col("price") - F.col("prev_price")
    pct = F.when(F.col("prev_price") != 0, 100.0 * change.cast("double") / F.col("prev_price").cast("double"))
    return m.select("*", change.alias("price_change"), pct.alias("pct_change"))


def _covered_lines(spark, tables_dir):
    """Kept, version-matched lines paired with every staged promotion covering them."""
    orders, menu, promos = _staged(spark, tables_dir)
    lines = pricing.versioned_lines(orders, menu)
    p = promos.select("id", "start_date", "end_date", F.col("disc_value").alias("rate"),
                      F.col("max_disc").alias("cap"))
    days = bounded_broadcast(expand_days(p, "start_date", "end_date", "_day"))
    return promos, lines.join(days, F.col("sales_date") == F.col("_day"))


def _staged(spark, tables_dir):
    from kedai.jobs.sales import staged_tables
    return staged_tables(spark, tables_dir)


PROMO_KEY = ["id", "start_date", "end_date"]


def promotion_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged promotion: lines covered, discount given and revenue before and after."""
    promos, cov = _covered_lines(spark, tables_dir)
    disc = capped_discount(F.col("price"), F.col("rate"), F.col("cap"), F.lit(True))
    g = cov.groupBy(*PROMO_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("total_quantity"),
        F.sum(disc * F.col("quantity")).cast(MONEY).alias("discount_given"),
        F.sum(F.col("price") * F.col("quantity")).alias("gross_revenue"))
    out = promos.select(*PROMO_KEY).join(g, PROMO_KEY, "left")
    given = F.coalesce(F.col("discount_given"), F.lit(0).cast(MONEY))
    gross = F.coalesce(F.col("gross_revenue"), F.lit(0).cast("bigint"))
    return out.select(*PROMO_KEY, F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
                      F.coalesce("total_quantity", F.lit(0).cast("bigint")).alias("total_quantity"),
                      given.alias("discount_given"), gross.alias("gross_revenue"),
                      (gross - given).cast(MONEY).alias("net_revenue"))


def promotion_cap_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged promotion: covered priced lines, and those where the cap sets the discount."""
    promos, cov = _covered_lines(spark, tables_dir)
    priced = cov.filter(F.col("price").isNotNull())
    g = priced.groupBy(*PROMO_KEY).agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.count_if(cap_binds(F.col("price"), F.col("rate"), F.col("cap"))).alias("n_capped"))
    out = promos.select(*PROMO_KEY).join(g, PROMO_KEY, "left")
    return out.select(*PROMO_KEY, F.coalesce("n_priced", F.lit(0).cast("bigint")).alias("n_priced"),
                      F.coalesce("n_capped", F.lit(0).cast("bigint")).alias("n_capped"))


def promotion_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day covered by a cleaned promotion: how many cover it, highest rate, lowest cap."""
    days = day_calendar(_clean_promotions(spark, tables_dir), "start_date", "end_date")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).cast("int").alias("n_promotions"), F.max("disc_value").alias("max_rate"),
        F.min("max_disc").alias("min_cap"))


def promotion_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive days covered by cleaned promotions."""
    return merged_periods(_clean_promotions(spark, tables_dir), "start_date", "end_date")


def overlapping_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of cleaned promotions whose ranges share days."""
    p = _clean_promotions(spark, tables_dir)
    pairs = overlapping_pairs(p, "line_no", "start_date", "end_date", ["id"])
    return pairs.select(F.col("a_line_no"), F.col("b_line_no"), "a_id", "b_id",
                        "overlap_start", "overlap_end", "overlap_days")


def multi_date_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders whose lines carry more than one sale date, with the date cleaning gives them."""
    lines = tables.order_lines(spark, tables_dir).filter(
        F.col("order_id").isNotNull() & F.col("sales_date").isNotNull())
    g = lines.groupBy("order_id").agg(
        F.count_distinct("sales_date").cast("int").alias("n_dates"), F.min("sales_date").alias("min_date"),
        F.max("sales_date").alias("max_date"), F.min_by("sales_date", "line_no").alias("first_line_date"))
    return g.filter(F.col("n_dates") >= 2)


def menu_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose recorded names differ only by case or white space."""
    m = tables.menu_prices(spark, tables_dir).filter(F.col("menu_id").isNotNull() & F.col("name").isNotNull())
    g = m.groupBy("menu_id").agg(
        F.count_distinct("name").cast("int").alias("n_raw_names"),
        F.count_distinct(normal_name(F.col("name"))).alias("_n_norm"),
        F.min(normal_name(F.col("name"))).alias("normal_name"))
    return g.filter((F.col("n_raw_names") >= 2) & (F.col("_n_norm") == 1)).drop("_n_norm")


def landing_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per number of days between sale and landing (UTC)."""
    lines = tables.order_lines(spark, tables_dir).filter(F.col("sales_date").isNotNull())
    lag = F.datediff(utc_day(F.col("landed_at")), F.col("sales_date")).cast("int")
    return lines.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_lines"))


def batch_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC load day: landed lines, missing fields and negative quantities."""
    lines = tables.order_lines(spark, tables_dir)
    return lines.groupBy(utc_day(F.col("landed_at")).alias("landed_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("order_id").isNull()).alias("n_null_order_id"),
        F.count_if(F.col("menu_id").isNull()).alias("n_null_menu_id"),
        F.count_if(F.col("quantity").isNull()).alias("n_null_quantity"),
        F.count_if(F.col("sales_date").isNull()).alias("n_null_sales_date"),
        F.count_if(F.col("quantity") < 0).alias("n_negative_quantity"))


def check_not_null(df: DataFrame, column: str, id_cols=("line_no",)) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN is not NULL); no rows means the test passes."""
    return df.filter(F.col(column).isNull()).select(*id_cols)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its count."""
    g = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field")).agg(
        F.count(F.lit(1)).alias("n_records"))
    return g.filter(F.col("n_records") > 1)


def check_order_id_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null test of order_id over the typed order lines."""
    return check_not_null(tables.order_lines(spark, tables_dir), "order_id")


def check_menu_id_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness test of menu_id over the landed menu table."""
    return check_unique(tables.menu_prices(spark, tables_dir), "menu_id")
