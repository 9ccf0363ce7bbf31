"""Small cases with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from kedai.functions.dates import week_number
from kedai.plans import cleaning, marts, pricing

ORDERS = "line_no long, order_id long, menu_id long, quantity long, sales_date date"
MENU = "line_no long, menu_id long, brand string, name string, price long, cogs long, effective_date date"


def day(text):
    return dt.date.fromisoformat(text)


def table(spark, schema, *rows):
    return spark.createDataFrame([(n, *r) for n, r in enumerate(rows, 1)], schema)


def test_nine_lines_from_landing_to_the_daily_mart(spark):
    first = day("2021-01-01")
    lines = [(1, 3, 5), (1, 3, 5), (1, 4, 3), (1, 4, 4), (1, 3, 5), (2, 4, 1), (2, 3, 2), (2, 4, 4)]
    orders = table(spark, ORDERS, *[(*x, first) for x in lines], (2, 2, 5, day("2021-01-02")))
    menu = table(spark, MENU, (4, "b", "four", 65000, 20000, first), (3, "b", "three", 100000, 40000, first),
                 (2, "b", "two", 25000, 7000, first))
    promotions = spark.createDataFrame([(first, day("2021-01-03"), 0.2, 40000)],
                                       "start_date date, end_date date, rate double, max_disc long")
    promotions = promotions.withColumn("disc_value", F.col("rate").cast("decimal(5,3)"))
    priced = pricing.daily_sales_transaction(cleaning.clean_orders_isolate(orders), menu, promotions)
    got = {(r.order_id, r.menu_id, r.quantity, r.sales_date, int(r.disc_value), r.total_cogs, r.total_price_befdisc,
            int(r.total_price_afdisc)) for r in priced.collect()}
    assert got == {
        (1, 4, 4, first, 13000, 80000, 260000, 208000),
        (1, 3, 5, first, 20000, 200000, 500000, 400000),
        (2, 3, 2, first, 20000, 80000, 200000, 160000),
        (2, 4, 4, first, 13000, 80000, 260000, 208000),
        (2, 2, 5, first, 5000, 35000, 125000, 100000),
    }
    [daily] = marts.daily_sales_trend(priced).collect()
    assert (daily.sales_date, daily.total_quantity, daily.total_cogs_daily, int(daily.total_discount_daily)) == (first, 20, 475000, 71000)
    assert (daily.gross_revenue_daily, int(daily.total_price_afdisc)) == (1345000, 1076000)
    assert (daily.total_profit_befdisc, int(daily.net_profit_daily)) == (870000, 601000)
    assert (daily.avg_price_per_item_befdisc, daily.avg_price_per_item_afdisc) == (67250, 53800)
    assert (round(daily.avg_profit_margin_befdisc, 3), round(daily.avg_profit_margin_afdisc, 3)) == (64.684, 55.855)


def test_weeks_start_on_the_first_monday(spark):
    days = spark.createDataFrame([(day("2021-01-01"),), (day("2020-01-06"),), (day("2020-01-05"),)], "d date")
    assert [r[0] for r in days.select(week_number(F.col("d"))).collect()] == [52, 1, 52]


def test_an_invalid_last_row_removes_its_valid_predecessor(spark):
    d = day("2021-05-01")
    orders = table(spark, ORDERS, (1, 3, 5, d), (1, 3, -5, d), (1, 4, 2, d), (2, 3, 1, d), (2, 3, None, d))
    assert [(r.order_id, r.menu_id) for r in cleaning.clean_orders_isolate(orders).collect()] == [(1, 4)]


def test_missing_prices_have_no_discount_and_reversed_ranges_cover_nothing(spark):
    d = day("2021-05-02")
    orders = table(spark, ORDERS, (1, 3, 2, d), (1, 4, 2, d))
    menu = table(spark, MENU, (3, "b", "x", 1000, 100, day("2021-05-01")), (3, "b", "x", 9000, 100, day("2021-05-03")))
    promotions = spark.createDataFrame([(day("2021-05-01"), d, 300), (day("2021-05-03"), day("2021-05-01"), 900)],
                                       "start_date date, end_date date, max_disc long")
    promotions = promotions.withColumn("disc_value", F.lit(0.5).cast("decimal(5,3)"))
    got = {r.menu_id: (r.price_per_menu_befdisc, int(r.disc_value)) for r in
           pricing.daily_sales_transaction(orders, menu, promotions).collect()}
    assert got == {3: (1000, 300), 4: (None, 0)}


def test_menu_dates_carry_over_to_the_next_item(spark):
    d = day("2021-05-01")
    menu = table(spark, MENU, (3, "b", "x", 1000, 100, d), (4, "b", "y", 1000, 100, None))
    assert {r.menu_id: r.effective_date for r in cleaning.clean_menu_fill(menu).collect()} == {3: d, 4: d}
