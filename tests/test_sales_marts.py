"""Sales marts against reference SQL on generated tables and on the odd-rows copy."""

import pytest

from kedai.jobs import sales, sales_sql
from tests.oracle import assert_same

CASES = [
    (sales.daily_sales_transaction, sales_sql.DAILY_SALES_TRANSACTION_SQL),
    (sales.daily_sales_trend, sales_sql.DAILY_SALES_TREND_SQL),
    (sales.weekly_sales_trend, sales_sql.WEEKLY_SALES_TREND_SQL),
    (sales.weekly_sales_trend_by_year, sales_sql.WEEKLY_SALES_TREND_BY_YEAR_SQL),
    (sales.month_to_date_sales, sales_sql.MONTH_TO_DATE_SALES_SQL),
    (sales.brand_daily_sales, sales_sql.BRAND_DAILY_SALES_SQL),
    (sales.brand_monthly_margin, sales_sql.BRAND_MONTHLY_MARGIN_SQL),
    (sales.menu_item_sales, sales_sql.MENU_ITEM_SALES_SQL),
    (sales.top_items_per_month, sales_sql.TOP_ITEMS_PER_MONTH_SQL),
    (sales.running_month_to_date, sales_sql.RUNNING_MONTH_TO_DATE_SQL),
    (sales.weekly_brand_sales, sales_sql.WEEKLY_BRAND_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_sql(spark, small_dir, job, sql):
    assert assert_same(job(spark, small_dir), sql, small_dir) > 0


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_mart_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), sql, odd_dir) > 0
