"""Spreadsheet, JSON-record and CSV sources."""

import os
import tempfile

import pytest

from kedai import schemas as S
from kedai.jobs import ingest, ingest_sql
from kedai.sources import sheets
from kedai.sources.files import read_csv_in_order
from tests.oracle import assert_same

CASES = [
    (ingest.scan_sheet_orders, ingest_sql.SCAN_SHEET_ORDERS_SQL),
    (ingest.scan_sheet_menu, ingest_sql.SCAN_SHEET_MENU_SQL),
    (ingest.scan_sheet_grid_long, ingest_sql.SCAN_SHEET_GRID_LONG_SQL),
    (ingest.sheet_snapshot_new_rows, ingest_sql.SHEET_SNAPSHOT_NEW_ROWS_SQL),
    (ingest.json_records_roundtrip, ingest_sql.JSON_RECORDS_ROUNDTRIP_SQL),
    (ingest.ingest_sales_tables, ingest_sql.INGEST_SALES_TABLES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_short_sheet_row_pads_with_null(spark):
    # Made-up spreadsheet payload for the test.
    payload = '{"range":"Order!A1:C3","majorDimension":"ROWS","values":[["order_id","menu_id","quantity"],["1"," 2 "],["x","-3","4"]]}'
    grids = spark.createDataFrame([(1, "k", "Order", None, 200, payload)], S.SHEET_GRIDS)
    rows = sheets.typed_rows(grids, "Order", {"order_id": "int", "menu_id": "int", "quantity": "int"}).collect()
    assert [(r.row_no, r.order_id, r.menu_id, r.quantity) for r in rows] == [(1, 1, 2, None), (2, None, -3, 4)]


def test_unknown_source_kind_fails_before_reading(spark):
    with pytest.raises(ValueError):
        ingest.load_sales_tables(spark, "/nonexistent-folder", "ftp")


def test_csv_seq_follows_file_order_and_splits(spark):
    d = tempfile.mkdtemp(prefix="kedai-csv-")
    paths = []
    expected = []
    n = 0
    for f in ["b.csv", "a.csv", "c.csv"]:
        p = os.path.join(d, f)
        with open(p, "w") as fh:
            fh.write("order_id,menu_id\n")
            for i in range(3000):
                n += 1
                fh.write(f"{n},{'' if i % 7 == 0 else i}\n")
                expected.append((n, n, None if i % 7 == 0 else i))
        paths.append(p)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from pyspark.sql import types as T
        schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("menu_id", T.LongType())])
        got = sorted(tuple(r) for r in read_csv_in_order(spark, paths, schema).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_sheet_source_kind_loads_typed_tables(spark, small_dir):
    got = {r.table_name: r.n_rows for r in ingest.ingest_sales_tables(spark, small_dir, "sheets").collect()}
    assert set(got) == {"order", "menu", "promotion"}
    assert got["order"] > 0
    loaded = ingest.load_sales_tables(spark, small_dir, "sheets")
    assert loaded["order"].columns == ["line_no", "order_id", "menu_id", "quantity", "sales_date"]
    assert loaded["order"].select("line_no").distinct().count() == loaded["order"].count()
