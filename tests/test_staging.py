"""Staging writes: upserts, ids, replay, incremental days and restart after a stop."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kedai import schemas as S
from kedai.jobs import staging, staging_sql
from kedai.sinks.staging import StagingInterrupted
from kedai.sources import tables
from tests.oracle import assert_same


def _root():
    return tempfile.mkdtemp(prefix="kedai-stage-")


def test_two_runs_match_sql_and_ids_are_unique(spark, odd_dir):
    out = staging.stage_orders_upsert(spark, odd_dir, _root())
    assert_same(out.select(*S.ORDER_COLUMNS), staging_sql.READ_STAGED_ORDERS_SQL, odd_dir)
    assert out.select("id").distinct().count() == out.count()
    assert out.filter(F.col("id") <= 0).count() == 0


def test_replaying_run_two_changes_nothing(spark, small_dir):
    root = _root()
    db = staging.StagingDatabase(spark, root)
    db.create_if_absent()
    _, run2 = staging.stage_two_order_runs(spark, small_dir, db)
    before = sorted(db.orders.current().collect())
    db.orders.commit_merge(run2, staging.order_merge("line_no"))
    assert sorted(db.orders.current().collect()) == before


def test_id_laws(spark, small_dir):
    out = staging.assign_staging_ids(spark, small_dir, _root()).collect()
    run1 = [r.id for r in out if r.first_run == 1]
    run2 = [r.id for r in out if r.first_run == 2]
    assert run1 and run2 and min(run2) > max(run1)
    assert len({r.id for r in out}) == len(out)


def test_upsert_replaces_quantity(spark):
    db = staging.StagingDatabase(spark, _root())
    db.create_if_absent()
    b1 = spark.createDataFrame([(1, 10, 7, 2, None)], "line_no long, order_id long, menu_id long, quantity long, sales_date date") \
        .withColumn("sales_date", F.lit("2021-01-05").cast("date"))
    b2 = b1.withColumn("quantity", F.lit(5).cast("bigint")).withColumn("line_no", F.lit(2).cast("bigint"))
    db.orders.commit_merge(b1, staging.order_merge("line_no"))
    first_id = db.orders.current().first().id
    db.orders.commit_merge(b2, staging.order_merge("line_no"))
    db.orders.commit_merge(b2, staging.order_merge("line_no"))
    rows = db.orders.current().collect()
    assert [(r.id, r.quantity) for r in rows] == [(first_id, 5)]


def test_menu_and_promotions(spark, odd_dir):
    menu = staging.stage_menu_upsert(spark, odd_dir, _root())
    assert_same(menu.select(*S.MENU_COLUMNS), staging_sql.STAGED_MENU_COLUMNS_SQL, odd_dir)
    assert menu.select("id").distinct().count() == menu.count()
    assert_same(staging.stage_promotions_upsert(spark, odd_dir, _root()),
                staging_sql.STAGE_PROMOTIONS_UPSERT_SQL, odd_dir)
    assert_same(staging.stage_promotions_upsert_by_id(spark, odd_dir, _root()),
                staging_sql.STAGE_PROMOTIONS_UPSERT_BY_ID_SQL, odd_dir)
    assert_same(staging.staging_upsert_changes(spark, odd_dir), staging_sql.STAGING_UPSERT_CHANGES_SQL, odd_dir)


def test_promotion_moves(spark):
    promos = spark.createDataFrame(
        [(1, 5, "2021-01-01", "2021-01-03", "0.100", 100), (2, 5, "2021-02-01", "2021-02-03", "0.300", 200)],
        "line_no long, id long, start_date string, end_date string, disc_value string, max_disc long").select(
        "line_no", "id", F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        F.col("disc_value").cast("decimal(5,3)").alias("disc_value"), "max_disc")
    from kedai.plans import staging as plans
    assert plans.staged_promotions(promos).count() == 2
    by_id = plans.staged_promotions_by_id(promos).collect()
    assert len(by_id) == 1 and str(by_id[0].start_date) == "2021-01-01" and str(by_id[0].disc_value) == "0.300"


def test_incremental_matches_sql_and_resume_equals_uninterrupted(spark, small_dir):
    full = staging.incremental_stage_orders(spark, small_dir, _root(), days_per_commit=200)
    assert_same(full.select(*S.ORDER_COLUMNS), staging_sql.INCREMENTAL_STAGED_ORDERS_SQL, small_dir)
    resumed = staging.resume_staging_after_stop(spark, small_dir, _root(), days_per_commit=200, stop_after=1)
    assert sorted(resumed.select(*S.ORDER_COLUMNS).collect()) == sorted(full.select(*S.ORDER_COLUMNS).collect())
    assert resumed.select("id").distinct().count() == resumed.count()


def test_rerun_of_committed_days_changes_nothing(spark, small_dir):
    root = _root()
    db = staging.StagingDatabase(spark, root)
    lines = tables.order_lines(spark, small_dir)
    staging.stage_order_days(spark, lines, db.orders, days_per_commit=300)
    n = len(db.orders.history())
    assert staging.stage_order_days(spark, lines, db.orders, days_per_commit=300) == 0
    assert len(db.orders.history()) == n


def test_later_batches_change_the_staged_tables(spark, small_dir, odd_dir):
    root = _root()
    first = staging.stage_menu_upsert(spark, small_dir, root).count()
    both = staging.stage_menu_upsert(spark, odd_dir, root)
    keys = {(r.menu_id, r.effective_date) for d in (small_dir, odd_dir) for r in staging.stage_menu_upsert(spark, d).collect()}
    assert both.count() == len(keys) > first


def test_load_days_are_staged_after_whole_runs(spark, small_dir):
    root = _root()
    staging.stage_orders_upsert(spark, small_dir, root)
    db = staging.StagingDatabase(spark, root)
    assert staging.stage_order_days(spark, tables.order_lines(spark, small_dir), db.orders, days_per_commit=600) > 0


def test_interrupted_write_is_not_exposed(spark, small_dir):
    def stop(folder):
        raise StagingInterrupted(folder)

    root = _root()
    db = staging.StagingDatabase(spark, root)
    lines = tables.order_lines(spark, small_dir)
    staging.stage_order_days(spark, lines, db.orders, days_per_commit=300, max_commits=1)
    before = sorted(db.orders.current().collect())
    with pytest.raises(StagingInterrupted):
        staging.stage_order_days(spark, lines, db.orders, days_per_commit=300, max_commits=1, before_commit=stop)
    assert sorted(db.orders.current().collect()) == before
    versions = os.listdir(os.path.join(root, "orders", "data"))
    assert len(versions) == 2


def test_export_promotions_index(spark, small_dir):
    out = staging.export_staged_promotions_csv(spark, small_dir).collect()
    assert sorted(r.row_index for r in out) == list(range(len(out)))
    assert_same(spark.createDataFrame(out).drop("row_index"), staging_sql.STAGE_PROMOTIONS_UPSERT_SQL, small_dir)
