"""Daily sales per outlet from spreadsheet reads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kedai import schemas
from kedai.jobs import outlets
from kedai.plans import cleaning, pricing

ORDER, MENU = ["order_id", "menu_id", "quantity", "sales_date"], ["menu_id", "brand", "name", "price", "cogs", "effective_date"]
PROMOTION = ["id", "start_date", "end_date", "disc_value", "max_disc"]


@pytest.fixture
def made_up_reads(spark, tmp_path):
    """Two outlets that use the same ids, with an older read, a failed one and an outlet without menu."""
    def read(n, outlet, sheet, *rows, status=200, hour=9):
        payload = json.dumps({"values": [list(map(str, row)) for row in rows]} if status == 200 else {"error": {"code": status}})
        return n, outlet, sheet, dt.datetime(2021, 5, 9, hour, tzinfo=dt.timezone.utc), status, payload

    spark.createDataFrame([
        read(1, "a", "Order", ORDER, (1, 7, 9, "2021/05/03"), (2, 7, 9, "2021/05/03"), hour=8),
        read(2, "a", "Order", ORDER, (1, 7, 2, "2021/05/03"), (1, 8, 1, "2021/05/04")),
        read(3, "a", "Order", ORDER, status=429, hour=10),
        read(4, "a", "Menu", MENU, (7, "x", "soup", 100, 40, "2021-05-01"), (8, "x", "tea", 10, 4, "2021-05-01")),
        read(5, "a", "Promotion", PROMOTION, (1, "2021-05-03", "2021-05-03", "0.5", 30)),
        read(6, "b", "Order", ORDER, (1, 7, 3, "2021/05/03")),
        read(7, "b", "Menu", MENU, (7, "y", "cake", 1000, 1, "2021-05-01"), (7, "y", "cake", 2000, 1, "2021-05-02")),
        read(8, "c", "Order", ORDER, (1, 7, 3, "2021/05/03")),
    ], schemas.SHEET_GRIDS).write.parquet(f"{tmp_path}/sheet_grids.parquet")
    return str(tmp_path)


def test_outlets_with_equal_ids_never_meet(spark, made_up_reads, tmp_path):
    expected = {("a", 3, 210, 145, 84, 3), ("b", 3, 6000, 6000, 3, 3), ("c", 3, None, None, None, 3)}
    for _ in range(2):  # a rerun leaves the staging tables as they are
        rows = outlets.outlet_sales_refresh(spark, made_up_reads, root=f"{tmp_path}/staging").collect()
        assert {(r[0], r[1].day, r[2], r[3] and int(r[3]), r[4], r[5]) for r in rows} == expected
        staged = outlets.OutletStaging(spark, f"{tmp_path}/staging")
        assert [t.count() for t in staged.current()] == [4, 4, 1]


def test_each_outlet_is_what_it_would_be_alone(spark, small_dir):
    found = outlets.outlet_sales_refresh(spark, small_dir).collect()
    loaded = outlets.outlet_tables(spark, small_dir)
    keys = sorted({r.spreadsheet_key for r in found})
    assert keys
    for key in keys[:2]:
        order, menu, promotion = (loaded[t].where(F.col(outlets.OUTLET) == key) for t in ("order", "menu", "promotion"))
        menu = cleaning.rows.keep_last(cleaning.clean_menu_isolate(menu), schemas.MENU_STAGING_KEY, "line_no")
        alone = pricing.daily_sales_transaction(cleaning.clean_orders_isolate(order), menu, cleaning.clean_promotions(promotion))
        assert sorted(outlets.outlet_daily_sales(alone.withColumn(outlets.OUTLET, F.lit(key))).collect()) == sorted(r for r in found if r.spreadsheet_key == key)


def test_landed_tables_are_one_outlet(spark, small_dir):
    rows = outlets.outlet_sales_refresh(spark, small_dir, source="files").collect()
    assert rows and {r.spreadsheet_key for r in rows} == {""}


def test_unknown_source_kinds_are_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        outlets.outlet_sales_refresh(spark, "/nonexistent-folder", source="fax")
