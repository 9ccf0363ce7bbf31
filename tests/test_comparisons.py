"""First against final figures and promoted against other days, on small cases and against SQL."""

import datetime as dt

import pytest

from kedai.jobs import comparisons, comparisons_sql
from tests.oracle import assert_same


def day(n, hour=0):
    return dt.datetime(2021, 5, n, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame([(3, dt.date(2021, 5, 1), "b", "x", 10, 1), (4, dt.date(2021, 5, 1), "b", "y", 100, 1)],
                                 "menu_id long, effective_date date, brand string, name string, price long, cogs long")


def restated(spark, menu, *lines):
    rows = [(n, landed, order, item, quantity, sold.date() if sold else None) for n, (landed, order, item, quantity, sold) in enumerate(lines)]
    orders = spark.createDataFrame(rows, "line_no long, landed_at timestamp, order_id long, menu_id long, quantity long, sales_date date")
    return {r.sales_date.day: tuple(r)[1:] for r in comparisons.restated_sales(orders, menu).collect()}


def test_a_late_correction_replaces_a_line(spark, menu):
    found = restated(spark, menu, (day(4, 6), 1, 3, 2, day(3)), (day(4, 6), 1, 4, 1, day(3)), (day(5), 1, 3, 5, day(3)), (day(5, 6), 2, 9, 7, day(4)))
    assert found == {3: (2, 2, 3, 6, 120, 150, 30), 4: (1, 1, 7, 7, 0, 0, 0)}


def test_a_late_line_can_move_an_order_to_another_day_or_remove_one(spark, menu):
    # The first line of order 1 is replaced by a late one, so the second decides the order's date.
    moved = restated(spark, menu, (day(4, 6), 1, 3, 2, day(3)), (day(4, 6), 1, 4, 1, day(4)), (day(9), 1, 3, 2, day(3)))
    assert moved == {3: (2, 0, 3, 0, 120, 0, -120), 4: (0, 2, 0, 3, 0, 120, 120)}
    assert restated(spark, menu, (day(4), 1, 3, 2, day(3)), (day(8), 1, 3, -2, day(3))) == {3: (1, 0, 2, 0, 20, 0, -20)}


def test_lines_without_order_or_date_report_nothing(spark, menu):
    assert restated(spark, menu, (day(4), None, 3, 2, day(3)), (day(4), 1, 3, 2, None)) == {}


@pytest.mark.parametrize("job, sql", [(comparisons.daily_sales_restatement, comparisons_sql.DAILY_SALES_RESTATEMENT_SQL),
                                      (comparisons.promotion_uplift, comparisons_sql.PROMOTION_UPLIFT_SQL)])
def test_comparisons_match_sql(spark, small_dir, odd_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0
    assert assert_same(job(spark, odd_dir), sql, odd_dir) > 0


def test_uplift_compares_equal_weekdays_and_counts_days_without_sales(spark):
    # Monday the 3rd to Monday the 17th; the 10th and Tuesday the 11th are promoted, twice.
    sales = [(3, 4, 3), (3, 6, 10), (3, 2, 17), (3, 8, 11), (4, 5, 10), (5, 1, 3), (5, 1, 17)]
    lines = spark.createDataFrame([(item, n, dt.date(2021, 5, d)) for item, n, d in sales], "menu_id long, quantity long, sales_date date")
    ranges = spark.createDataFrame([(dt.date(2021, 5, a), dt.date(2021, 5, b)) for a, b in [(10, 11), (11, 11), (14, 12)]], "start_date date, end_date date")
    found = {r.menu_id: tuple(r)[1:] for r in comparisons.uplift_per_item(lines, ranges).collect()}
    assert found == {3: (2, 7.0, 1.5, 7 / 1.5), 4: (0, None, None, None), 5: (2, 0.0, 0.5, 0.0)}


def test_restated_orders_are_in_partitions_of_bounded_size(spark, menu, monkeypatch):
    spread = []
    monkeypatch.setattr(comparisons, "partition_by", lambda df, key, n: spread.append((key, n)) or df)
    found = restated(spark, menu, (day(4, 6), 1, 3, 2, day(3)), (day(4, 6), 2, 4, 1, day(3)))
    assert found == {3: (2, 2, 3, 3, 120, 120, 0)} and spread == [("order_id", 4)]
