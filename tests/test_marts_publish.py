"""Published marts and the whole refresh run."""

import datetime as dt
import os
import tempfile

import pytest

from kedai.jobs import marts, sales_sql
from tests.oracle import assert_same


def test_read_transaction_mart_matches_sql(spark, odd_dir):
    assert_same(marts.read_transaction_mart(spark, odd_dir), sales_sql.DAILY_SALES_TRANSACTION_SQL, odd_dir)


def test_publish_registers_all_views(spark, small_dir):
    names = {r.view_name for r in marts.publish_marts(spark, small_dir).collect()}
    assert names == set(marts.MART_VIEWS)
    assert spark.table("weekly_sales_trend").count() > 0


def test_refresh_matches_sql_and_rerun_is_idempotent(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="kedai-refresh-")
    day = dt.date(2024, 1, 2)
    first = marts.sales_mart_refresh(spark, odd_dir, "isolate", day, root)
    assert_same(first, sales_sql.SALES_MART_REFRESH_SQL, odd_dir)
    rows1 = sorted(first.collect())
    from kedai.jobs.staging import StagingDatabase
    db = StagingDatabase(spark, os.path.join(root, "staging"))
    staged1 = sorted(db.orders.current().collect())
    second = marts.sales_mart_refresh(spark, odd_dir, "isolate", day, root)
    assert sorted(second.collect()) == rows1
    assert sorted(db.orders.current().collect()) == staged1
    assert os.path.isdir(os.path.join(root, "quarantine", "order", "run_date=2024-01-02"))


def test_refresh_takes_any_other_text_for_fill(spark, small_dir):
    filled, other = (sorted(marts.sales_mart_refresh(spark, small_dir, policy, dt.date(2024, 1, 2)).collect()) for policy in ("fill", ""))
    assert filled == other and filled != sorted(marts.sales_mart_refresh(spark, small_dir, "isolate", dt.date(2024, 1, 2)).collect())


def test_refresh_rejects_bad_parameters(spark):
    with pytest.raises(ValueError):
        marts.sales_mart_refresh(spark, "/nonexistent-folder", None, dt.date(2024, 1, 1))
    with pytest.raises(ValueError):
        marts.sales_mart_refresh(spark, "/nonexistent-folder", "isolate", "2024-01-01")


def test_policy_impact_compares_both_runs(spark, odd_dir):
    found = marts.missing_policy_impact(spark, odd_dir)
    isolated = found.where("isolate_quantity is not null").select("sales_date", "isolate_gross_revenue", "isolate_net_revenue", "isolate_quantity")
    sql = f"SELECT sales_date, gross_revenue_daily AS isolate_gross_revenue, total_price_afdisc AS isolate_net_revenue, total_quantity AS isolate_quantity FROM ({sales_sql.SALES_MART_REFRESH_SQL})"
    assert_same(isolated, sql, odd_dir)
    filled = {r.sales_date: (r.gross_revenue_daily, r.total_quantity) for r in marts.sales_mart_refresh(spark, odd_dir, "fill").collect()}
    rows = found.collect()
    assert filled == {r.sales_date: (r.fill_gross_revenue, r.fill_quantity) for r in rows if r.sales_date in filled}
    assert all(r.quantity_change == (r.fill_quantity or 0) - (r.isolate_quantity or 0) for r in rows)


def test_marts_are_released_only_if_their_tests_pass(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS gate")
    found = marts.marts_release_gate(spark, small_dir, database="gate").collect()
    failed = {(r.relation_name, r.test_name) for r in found if not r.passed}
    assert len(found) == 5 and ("daily_sales_transaction", "unique") in failed and not any(r.released for r in found)
    assert spark.sql("SHOW VIEWS IN gate").isEmpty()
    assert all(r.released for r in marts.marts_release_gate(spark, small_dir, failed, database="gate").collect())
    before = spark.table("gate.daily_sales_trend").inputFiles()
    marts.marts_release_gate(spark, small_dir, database="gate")
    assert spark.table("gate.daily_sales_trend").inputFiles() == before and spark.sql("SHOW VIEWS IN gate").count() == len(marts.MART_VIEWS)
