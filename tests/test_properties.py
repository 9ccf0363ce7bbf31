"""Properties of the marts and plans: additive totals agree, results do not depend on
partitioning, and the flagship plan stays inside the JVM with no single-task window."""

from pyspark.sql import functions as F

from kedai.jobs import sales
from kedai.plans import cleaning
from kedai.sources import tables


def _totals(df, cols):
    return df.agg(*[F.sum(c).alias(c) for c in cols]).first()


def test_period_totals_agree(spark, small_dir):
    cols = ["total_quantity", "total_price_afdisc", "total_profit_befdisc"]
    daily = _totals(sales.daily_sales_trend(spark, small_dir), cols)
    weekly = _totals(sales.weekly_sales_trend(spark, small_dir), cols)
    monthly = _totals(sales.month_to_date_sales(spark, small_dir), cols)
    assert daily == weekly == monthly


def test_cleaning_ignores_partitioning(spark, small_dir):
    lines = tables.order_lines(spark, small_dir)
    a = sorted(cleaning.clean_orders_isolate(lines).collect())
    b = sorted(cleaning.clean_orders_isolate(lines.repartition(13, "menu_id")).collect())
    c = sorted(cleaning.clean_orders_isolate(lines.coalesce(1)).collect())
    assert a == b == c


def test_flagship_plan_has_no_python_and_no_global_window(spark, small_dir):
    plan = sales.daily_sales_trend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
