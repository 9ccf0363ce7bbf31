"""Spreadsheet read responses landed as JSON payloads.

A successful payload holds ``values``: an array of rows of strings whose first row
is the header. Trailing empty cells are omitted, so a row may be shorter than the
header; such cells read as NULL. Cells map to columns by header name.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from kedai.functions.dates import parse_iso_date, parse_sales_date
from kedai.functions.text import parse_decimal, parse_integer

PAYLOAD = T.StructType([
    T.StructField("range", T.StringType()), T.StructField("majorDimension", T.StringType()),
    T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
])

ORDER_SHEET = {"order_id": "int", "menu_id": "int", "quantity": "int", "sales_date": "sales_date"}
MENU_SHEET = {"menu_id": "int", "brand": "text", "name": "text", "price": "int", "cogs": "int",
              "effective_date": "iso_date"}
PROMOTION_SHEET = {"id": "int", "start_date": "iso_date", "end_date": "iso_date", "disc_value": "rate",
                   "max_disc": "int"}

PARSERS = {
    "int": parse_integer,
    "text": lambda c: c,
    "sales_date": parse_sales_date,
    "iso_date": parse_iso_date,
    "rate": lambda c: parse_decimal(c, "decimal(5,3)"),
}


def successful(grids: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Reads with HTTP status 200, optionally of one sheet, with the payload parsed."""
    ok = grids.filter(F.col("http_status") == 200)
    if sheet_name is not None:
        ok = ok.filter(F.col("sheet_name") == sheet_name)
    return ok.withColumn("_values", F.from_json("payload", PAYLOAD)["values"])


def data_row_count(values: Column) -> Column:
    """Number of rows after the header."""
    return F.greatest(F.size(values) - 1, F.lit(0))


def grid_rows(grids: DataFrame, keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """One row per data row: ``keep`` columns, row_no (1-based after the header), _header, _row."""
    data = F.when(F.size("_values") > 1, F.slice("_values", 2, F.size("_values") - 1))
    rows = grids.select(*keep, F.get(F.col("_values"), 0).alias("_header"),
                        F.posexplode(data).alias("_pos", "_row"))
    return rows.select(*keep, (F.col("_pos") + 1).cast("int").alias("row_no"), "_header", "_row")


def cell(name: str) -> Column:
    """The cell under header ``name``; NULL when the header lacks it or the row is short."""
    idx = F.array_position(F.col("_header"), F.lit(name))
    return F.when(idx > 0, F.get(F.col("_row"), (idx - 1).cast("int")))


def typed_rows(grids: DataFrame, sheet_name: str, layout: Mapping[str, str],
               keep: tuple[str, ...] = ("fetch_id",)) -> DataFrame:
    """Successful reads of one sheet -> typed rows (keep..., row_no, layout columns)."""
    rows = grid_rows(successful(grids, sheet_name), keep)
    return rows.select(*keep, "row_no", *[PARSERS[kind](cell(c)).alias(c) for c, kind in layout.items()])


def long_cells(grids: DataFrame) -> DataFrame:
    """Every successful read as one row per (data row, header column) with the raw cell text."""
    rows = grid_rows(successful(grids), ("fetch_id", "sheet_name"))
    cells = rows.select("fetch_id", "sheet_name", "row_no", "_row",
                        F.posexplode("_header").alias("_c", "column_name"))
    return cells.select("fetch_id", "sheet_name", "row_no", "column_name",
                        F.get(F.col("_row"), F.col("_c")).alias("cell"))
