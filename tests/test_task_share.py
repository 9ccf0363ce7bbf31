"""Large tables are spread over more tasks, so that none has to hold more lines."""

import datetime as dt

import pytest

from kedai import schemas
from kedai.jobs import lookups, marts, menu_decisions, sales
from kedai.operators import rows
from kedai.plans import cleaning

JOBS = [
    sales.daily_sales_transaction,
    marts.publish_marts,
    marts.read_transaction_mart,
    menu_decisions.menu_engineering_classes,
    menu_decisions.revenue_change_drivers,
    sales.top_items_per_month,
    sales.menu_item_sales,
    sales.brand_monthly_margin,
    sales.daily_sales_trend,
    sales.month_to_date_sales,
    lookups.promotion_effectiveness,
    sales.running_month_to_date,
    sales.weekly_brand_sales,
    sales.weekly_sales_trend,
    sales.weekly_sales_trend_by_year,
]

#: Jobs whose order lines are dealt by their keys before repeated ones are dropped.
DEALT_JOBS = [
    marts.publish_marts,
    marts.read_transaction_mart,
    menu_decisions.menu_engineering_classes,
    menu_decisions.revenue_change_drivers,
    sales.top_items_per_month,
    sales.menu_item_sales,
    sales.brand_monthly_margin,
    sales.daily_sales_trend,
    sales.month_to_date_sales,
    lookups.promotion_effectiveness,
    sales.running_month_to_date,
    sales.weekly_brand_sales,
    sales.weekly_sales_trend,
    sales.weekly_sales_trend_by_year,
]


def test_cleaned_lines_are_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 20)
    day = dt.date(2024, 5, 1)
    lines = spark.createDataFrame([(i, i // 2, i % 2, 1, day) for i in range(200)],
                                  "line_no bigint, order_id bigint, menu_id bigint, quantity bigint, sales_date date")
    for clean in (cleaning.clean_orders_isolate, cleaning.clean_orders_fill):
        cleaned = clean(lines)
        assert cleaned.rdd.getNumPartitions() == 10
        assert cleaned.count() == 200


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_spreads_order_lines(spark, sales_dir, monkeypatch, job):
    spread = []
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 500)
    partition_by = rows.partition_by

    def noted(df, key, n_rows):
        spread.append((key, rows.tasks_for(spark, n_rows)))
        return partition_by(df, key, n_rows)

    monkeypatch.setattr(rows, "partition_by", noted)
    job(spark, sales_dir)
    assert set(spread) == {("order_id", 6)}


def test_last_rows_are_kept_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 20)
    lines = spark.createDataFrame([(i, i % 150 or None, i) for i in range(200)], "line_no bigint, order_id bigint, quantity bigint")
    kept = rows.keep_last(lines, ["order_id"], "line_no", 200)
    assert kept.rdd.getNumPartitions() == 10
    assert sorted(r.line_no for r in kept.collect()) == list(range(50, 200))


@pytest.mark.parametrize("job", DEALT_JOBS, ids=lambda job: job.__name__)
def test_job_deals_order_lines_before_it_drops_repeated_ones(spark, sales_dir, monkeypatch, job):
    dealt = []
    keep_last = rows.keep_last

    def noted(df, keys, order_col, n_rows=None):
        if keys[:2] == schemas.ORDER_DEDUP_KEY:
            dealt.append(n_rows)
        return keep_last(df, keys, order_col, n_rows)

    monkeypatch.setattr(rows, "keep_last", noted)
    job(spark, sales_dir)
    assert dealt and None not in dealt
