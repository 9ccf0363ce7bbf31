"""Reports that help to decide on a menu: what to keep, reprice or drop, and what moved revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from kedai.functions.money import MONEY
from kedai.jobs.sales import daily_sales_transaction
from kedai.operators.joins import asof_join
from kedai.plans import cleaning, staging
from kedai.sources import tables


def _monthly_items(priced: DataFrame) -> DataFrame:
    """Units, revenue and cost of each brand's items per calendar month; ``month`` counts months from year 0."""
    month = F.year("sales_date") * 12 + F.month("sales_date") - 1
    return priced.where("price_per_menu_befdisc is not null").groupBy(month.alias("month"), "brand", "menu_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.sum("total_price_befdisc").alias("gross"),
        F.sum("total_price_afdisc").alias("net"), F.sum("total_cogs").alias("cogs"))


def _calendar(month: str) -> list:
    return [F.floor(F.col(month) / 12).cast("int").alias("Year"), (F.col(month) % 12 + 1).cast("int").alias("Month")]


def item_classes(priced: DataFrame) -> DataFrame:
    """Class of each item sold in a month, against the other items of its brand.

    Popular items sell at least 70 % of the brand's units per item, profitable ones earn at least its
    profit per unit. Both hold for a 'star', only the first for a 'plowhorse', only the second for a
    'puzzle' and none for a 'dog'. ``priced`` are priced order lines; items without units are left out.
    """
    items = _monthly_items(priced).where("units > 0").withColumn("profit", (F.col("net") - F.col("cogs")).cast(MONEY))
    brand = Window.partitionBy("month", "brand")
    items = items.select("*", F.count("*").over(brand).alias("n"), F.sum("units").over(brand).alias("all_units"),
                         F.sum("profit").over(brand).cast(MONEY).alias("all_profit"))
    # Multiplied out, so nothing is rounded.
    popular = F.col("units").cast("decimal(20,0)") * F.col("n") * 10 >= F.col("all_units").cast("decimal(20,0)") * 7
    profitable = F.col("profit") * F.col("all_units") >= F.col("all_profit") * F.col("units")
    name = (F.when(popular & profitable, "star").when(popular, "plowhorse").when(profitable, "puzzle").otherwise("dog"))
    return items.select(*_calendar("month"), "brand", "menu_id", "units", "profit", name.alias("item_class"))


def menu_engineering_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's items by popularity and unit profit, month by month."""
    return item_classes(daily_sales_transaction(spark, tables_dir))


def revenue_drivers(priced: DataFrame) -> DataFrame:
    """Why a brand's net revenue changed from one calendar month to the next.

    Items sold in both months give a price and a volume effect, others are new or dropped; what
    discounts took more or less is the rest. The five effects add up to the change. A brand without
    sales in both months has no row.
    """
    items = _monthly_items(priced)
    first, last = (items.agg(f("month").alias("month")).scalar() for f in (F.min, F.max))
    # Every month's figures count as the new ones of that month and as the old ones of the next.
    both = items.where("units > 0").select("brand", "menu_id", "units", "gross", "net", "month", F.explode(F.array(F.lit(1), F.lit(0))).alias("now"))
    both = both.withColumn("month", F.col("month") + 1 - F.col("now")).where((F.col("month") > first) & (F.col("month") <= last))
    pairs = both.groupBy("month", "brand", "menu_id").agg(*(
        F.sum(F.when(F.col("now") == now, F.col(c))).alias(f"{c}{now}") for c in ("units", "gross", "net") for now in (0, 1)))

    def total(value, kind):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    sums = pairs.groupBy("month", "brand").agg(
        (total("net1", MONEY) - total("net0", MONEY)).cast(MONEY).alias("revenue_change"),
        total(F.expr("(gross1 / units1 - gross0 / units0) * units1"), "double").alias("price_effect"),
        total(F.expr("(units1 - units0) * (gross0 / units0)"), "double").alias("volume_effect"),
        total(F.when(F.col("units0").isNull(), F.col("gross1")), "bigint").alias("new_item_effect"),
        (-total(F.when(F.col("units1").isNull(), F.col("gross0")), "bigint")).alias("dropped_item_effect"),
        (total("net1", MONEY) - total("gross1", MONEY) - total("net0", MONEY) + total("gross0", MONEY)).cast(MONEY).alias("discount_effect"))
    return sums.select(*_calendar("month"), *sums.columns[1:])


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's monthly change in net revenue by price, volume, new and dropped items, and discounts."""
    return revenue_drivers(daily_sales_transaction(spark, tables_dir))


def price_responses(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Units and profit per day under each changed price and under the one before.

    ``lines`` are cleaned order lines, ``versions`` one row per item and effective date. A version's
    days are those from its effective date until the next version's, within the days that ``lines``
    span; days without sales count. A change has a row if both versions have a day. Promotions are
    not applied.
    """
    sold = asof_join(lines.select("menu_id", "quantity", "sales_date"), versions, "menu_id", "sales_date", "effective_date", [])
    sold = sold.groupBy("menu_id", "effective_date").agg(F.sum("quantity").alias("units"), F.min("sales_date").alias("first"), F.max("sales_date").alias("last"))
    first, last = (sold.agg(f(c).alias(c)).scalar() for f, c in ((F.min, "first"), (F.max, "last")))
    item = Window.partitionBy("menu_id").orderBy("effective_date")
    ends = F.coalesce(F.date_sub(F.lead("effective_date").over(item), 1), last)
    days = F.datediff(F.least(ends, last), F.greatest("effective_date", first)) + 1
    rates = versions.select("menu_id", "effective_date", "price", "cogs", days.alias("days")).join(
        sold.select("menu_id", "effective_date", "units"), ["menu_id", "effective_date"], "left")
    units = F.coalesce("units", F.lit(0))
    rates = rates.where("days > 0 or days is null").select(
        "menu_id", "effective_date", "price", F.col("days").cast("bigint").alias("days"), (units / F.col("days")).alias("units_per_day"),
        ((F.col("price") - F.col("cogs")) * units / F.col("days")).alias("profit_per_day"))
    # Versions with days follow each other without a gap, so the row before is the previous version.
    measures = ["price", "days", "units_per_day", "profit_per_day"]
    paired = rates.select("*", *(F.lag(c).over(item).alias(f"prev_{c}") for c in measures))
    return paired.where("price != prev_price").select("menu_id", "effective_date", *(f"{p}{c}" for c in measures for p in ("prev_", "")))


def price_change_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every price change did to the item's units and profit per day."""
    menu = staging.staged_menu(cleaning.clean_menu_isolate(tables.menu_prices(spark, tables_dir)))
    return price_responses(cleaning.clean_orders_isolate(tables.order_lines(spark, tables_dir)), menu)


def pairs_in_baskets(lines: DataFrame) -> DataFrame:
    """How often two items share an order, against how often they would by chance.

    A basket is an order's set of items. Equal baskets are counted first, so pairs are built once for
    each different one. ``lift`` over 1 means more often than chance.
    """
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("menu_id")).alias("items"))
    baskets = baskets.groupBy("items").agg(F.count("*").alias("n"))
    total = baskets.agg(F.sum("n").alias("n")).scalar()
    single = baskets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    pairs = baskets.where(F.size("items") > 1).select("items", "n", F.posexplode("items").alias("at", "item_a"))
    pairs = pairs.select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"), "n")
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_orders"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_orders_{side}")), f"item_{side}")
    n, a, b = (F.col(c).cast("double") for c in ("n_orders", "n_orders_a", "n_orders_b"))
    return pairs.select("item_a", "item_b", "n_orders", "n_orders_a", "n_orders_b", (n / a).alias("confidence_a_b"),
                        (n / b).alias("confidence_b_a"), (n * total / (a * b)).alias("lift"))


def item_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that are ordered together, with how much more often than by chance."""
    return pairs_in_baskets(cleaning.clean_orders_isolate(tables.order_lines(spark, tables_dir)))
