"""Staging tables and marts in the catalog, as other sessions see them."""

import uuid

import pytest

from kedai.jobs import sales_sql, staging_sql, warehouse
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def database(spark, small_dir):
    name = f"test_{uuid.uuid4().hex[:8]}"
    yield name, warehouse.warehouse_catalog(spark, small_dir, name).collect()
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_another_session_reads_all_relations_by_name(spark, small_dir, database):
    other = spark.newSession()
    name, _ = database
    for relation, columns, sql in [
            ("order_staging", ["order_id", "menu_id", "quantity", "sales_date"], staging_sql.READ_STAGED_ORDERS_SQL),
            ("menu_staging", ["menu_id", "brand", "name", "price", "cogs", "effective_date"], staging_sql.STAGED_MENU_COLUMNS_SQL),
            ("promotion_staging", ["*"], staging_sql.STAGE_PROMOTIONS_UPSERT_SQL),
            ("daily_sales_transaction", ["*"], sales_sql.DAILY_SALES_TRANSACTION_SQL),
            ("daily_sales_trend", ["*"], sales_sql.DAILY_SALES_TREND_SQL),
            ("weekly_sales_trend", ["*"], sales_sql.WEEKLY_SALES_TREND_SQL),
            ("month_to_date_sales", ["*"], sales_sql.MONTH_TO_DATE_SALES_SQL)]:
        assert assert_same(other.table(f"{name}.{relation}").select(*columns), sql, small_dir) > 0


def test_every_column_is_listed_with_type_rows_and_nulls(spark, database):
    name, rows = database
    listed = {(r.relation_name, r.column_name): r for r in rows}
    assert len(listed) == len(rows) == 5 + 7 + 5 + 13 + 12 + 12 + 13
    assert tuple(listed["menu_staging", "price"])[1:5] == ("table", 5, "price", "bigint")
    assert tuple(listed["daily_sales_trend", "total_discount_daily"])[1:5] == ("view", 8, "total_discount_daily", "decimal(38,3)")
    priced = spark.table(f"{name}.daily_sales_transaction")
    brand = listed["daily_sales_transaction", "brand"]
    assert (brand.n_rows, brand.n_null) == (priced.count(), priced.where("brand is null").count())


def test_a_rerun_changes_nothing_and_creating_keeps_existing_tables(spark, small_dir, database):
    name, rows = database
    staged = sorted(spark.table(f"{name}.order_staging").collect())
    assert warehouse.warehouse_catalog(spark, small_dir, name).collect() == rows
    created = warehouse.create_staging_tables(spark, small_dir, name).collect()
    assert [r.created for r in created] == [False] * 3
    assert sorted(spark.table(f"{name}.order_staging").collect()) == staged


def test_missing_tables_are_created_and_filled(spark, small_dir):
    name = f"test_{uuid.uuid4().hex[:8]}"
    rows = {r.table_name: r for r in warehouse.create_staging_tables(spark, small_dir, name).collect()}
    assert all(r.created and r.n_rows for r in rows.values()) and set(rows) == set(warehouse.STAGING_TABLES)
    assert_same(spark.table(f"{name}.order_staging").drop("id"), staging_sql.READ_STAGED_ORDERS_SQL, small_dir)
    spark.sql(f"DROP DATABASE {name} CASCADE")
