"""Menu reports against SQL, and on small cases worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from kedai.jobs import menu_decisions, menu_decisions_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (menu_decisions.menu_engineering_classes, menu_decisions_sql.MENU_ENGINEERING_CLASSES_SQL),
    (menu_decisions.revenue_change_drivers, menu_decisions_sql.REVENUE_CHANGE_DRIVERS_SQL),
    (menu_decisions.price_change_response, menu_decisions_sql.PRICE_CHANGE_RESPONSE_SQL),
    (menu_decisions.item_pair_affinity, menu_decisions_sql.ITEM_PAIR_AFFINITY_SQL)])
def test_menu_reports_match_sql(spark, small_dir, odd_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0
    assert_same(job(spark, odd_dir), sql, odd_dir)


def priced(spark, *rows):
    """Lines of (month, item, quantity, price, discounted price, cost), all of one brand."""
    lines = [(dt.date(2021, m, 5), "b", item, q, p, q * p if p else None, Decimal(q * d) if p else None, q * c if p else None) for m, item, q, p, d, c in rows]
    return spark.createDataFrame(lines, "sales_date date, brand string, menu_id long, quantity long, price_per_menu_befdisc long, "
                                        "total_price_befdisc long, total_price_afdisc decimal(38,3), total_cogs long")


def test_item_classes_count_equality_as_passed(spark):
    # Three items with 30 units: 7 are exactly 70 % of the average. The brand earns 3 per unit.
    rows = priced(spark, (1, 1, 7, 10, 10, 7), (1, 2, 17, 10, 10, 7), (1, 3, 6, 10, 10, 7), (1, 4, 0, 10, 10, 7), (1, 5, 9, None, 0, 0), (2, 3, 1, 10, 10, 12))
    found = {(r.Month, r.menu_id): (r.units, r.profit, r.item_class) for r in menu_decisions.item_classes(rows).collect()}
    assert found == {(1, 1): (7, 21, "star"), (1, 2): (17, 51, "star"), (1, 3): (6, 18, "puzzle"), (2, 3): (1, -2, "star")}


def test_revenue_effects_add_up(spark):
    rows = priced(spark, (1, 1, 10, 5, 5, 1), (1, 2, 4, 10, 9, 1), (2, 1, 12, 6, 5, 1), (2, 3, 1, 7, 7, 1), (4, 3, 0, 7, 7, 1))
    found = {r.Month: tuple(r)[3:] for r in menu_decisions.revenue_drivers(rows).collect()}
    assert found == {2: (-19, 12.0, 10.0, 7, -40, -8), 3: (-67, 0.0, 0.0, 0, -79, 12)}


def test_price_response_counts_days_without_sales(spark):
    day = lambda n: dt.date(2021, 5, n)
    versions = spark.createDataFrame([(1, day(1), 10, 4), (1, day(6), 12, 4), (1, day(8), 12, 5), (1, day(20), 9, 5), (2, day(1), 5, 1), (2, day(2), 6, 1)],
                                     "menu_id long, effective_date date, price long, cogs long")
    lines = spark.createDataFrame([(1, 6, day(4)), (1, 3, day(7)), (9, 1, day(3)), (9, 1, day(10))], "menu_id long, quantity long, sales_date date")
    found = [tuple(r) for r in menu_decisions.price_responses(lines, versions).collect()]
    assert found == [(1, day(6), 10, 12, 3, 2, 2.0, 1.5, 12.0, 12.0)]
