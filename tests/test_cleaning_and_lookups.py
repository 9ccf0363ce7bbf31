"""Cleaning jobs and lookup reports against reference SQL."""

import pytest

from kedai.jobs import cleaning, cleaning_sql, lookups, lookups_sql
from tests.oracle import assert_same

CASES = [
    (cleaning.conform_order_lines, cleaning_sql.CONFORM_ORDER_LINES_SQL),
    (cleaning.clean_orders_isolate, cleaning_sql.CLEAN_ORDERS_ISOLATE_SQL),
    (cleaning.clean_menu_isolate, cleaning_sql.CLEAN_MENU_ISOLATE_SQL),
    (cleaning.clean_promotions, cleaning_sql.CLEAN_PROMOTIONS_SQL),
    (cleaning.clean_orders_fill, cleaning_sql.CLEAN_ORDERS_FILL_SQL),
    (cleaning.clean_menu_fill, cleaning_sql.CLEAN_MENU_FILL_SQL),
    (cleaning.dedup_exact_rows, cleaning_sql.DEDUP_EXACT_ROWS_SQL),
    (cleaning.cleaning_row_accounting, cleaning_sql.CLEANING_ROW_ACCOUNTING_SQL),
    (lookups.asof_price_join, lookups_sql.ASOF_PRICE_JOIN_SQL),
    (lookups.promotion_interval_join, lookups_sql.PROMOTION_INTERVAL_JOIN_SQL),
    (lookups.unpriced_order_lines, lookups_sql.UNPRICED_ORDER_LINES_SQL),
    (lookups.order_basket_summary, lookups_sql.ORDER_BASKET_SUMMARY_SQL),
    (lookups.orphan_order_items, lookups_sql.ORPHAN_ORDER_ITEMS_SQL),
    (lookups.price_change_history, lookups_sql.PRICE_CHANGE_HISTORY_SQL),
    (lookups.promotion_effectiveness, lookups_sql.PROMOTION_EFFECTIVENESS_SQL),
    (lookups.promotion_cap_binding, lookups_sql.PROMOTION_CAP_BINDING_SQL),
    (lookups.promotion_calendar, lookups_sql.PROMOTION_CALENDAR_SQL),
    (lookups.promotion_periods, lookups_sql.PROMOTION_PERIODS_SQL),
    (lookups.overlapping_promotions, lookups_sql.OVERLAPPING_PROMOTIONS_SQL),
    (lookups.multi_date_orders, lookups_sql.MULTI_DATE_ORDERS_SQL),
    (lookups.menu_name_variants, lookups_sql.MENU_NAME_VARIANTS_SQL),
    (lookups.landing_lag_histogram, lookups_sql.LANDING_LAG_HISTOGRAM_SQL),
    (lookups.batch_quality_trend, lookups_sql.BATCH_QUALITY_TREND_SQL),
    (lookups.check_order_id_not_null, lookups_sql.CHECK_NOT_NULL_SQL),
    (lookups.check_menu_id_unique, lookups_sql.CHECK_UNIQUE_SQL),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


def test_strict_foreign_key_check_raises(spark):
    lines = spark.createDataFrame([(1, 10, 7), (2, 10, 8)], "line_no long, order_id long, menu_id long")
    menu = spark.createDataFrame([(7,)], "menu_id long")
    assert [r.line_no for r in lookups.orphan_lines(lines, menu).collect()] == [2]
    with pytest.raises(lookups.ForeignKeyViolation):
        lookups.orphan_lines(lines, menu, strict=True)
    assert lookups.orphan_lines(lines.filter("menu_id = 7"), menu, strict=True).count() == 0
