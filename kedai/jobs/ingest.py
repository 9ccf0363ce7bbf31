"""Ingest jobs: typed tables from landed files, spreadsheet payloads and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from kedai import schemas as S
from kedai.session import new_job_dir
from kedai.sources import sheets, tables
from kedai.functions.dates import parse_sales_date
from kedai.functions.text import parse_integer
from kedai.sources.files import read_csv_in_order, read_json_records, write_json_records

SOURCE_KINDS = ("files", "sheets", "database")


ORDER_CSV_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in S.ORDER_COLUMNS])


def read_order_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Order lines from headered CSV files in the source layout, in the given file order.

    ``seq`` is each line's 1-based position over all files; numbers become bigint,
    empty fields NULL, and sale dates are parsed as for the landed table.
    """
    raw = read_csv_in_order(spark, paths, ORDER_CSV_TEXT)
    return raw.select("seq", *[parse_integer(F.col(c)).alias(c) for c in S.ORDER_NUMERIC],
                      parse_sales_date(F.col("sales_date")).alias("sales_date"))


def scan_sheet_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows from successful order-sheet reads, one per grid row."""
    return sheets.typed_rows(tables.sheet_grids(spark, tables_dir), "Order", sheets.ORDER_SHEET)


def scan_sheet_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed price-version rows from successful menu-sheet reads, one per grid row."""
    return sheets.typed_rows(tables.sheet_grids(spark, tables_dir), "Menu", sheets.MENU_SHEET)


def scan_sheet_grid_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful read as one cell per row, with positions and header names."""
    return sheets.long_cells(tables.sheet_grids(spark, tables_dir))


def new_sheet_rows(grids: DataFrame) -> DataFrame:
    """Rows of each successful order-sheet read beyond what the previous successful
    read of the same workbook held. The window runs over reads, not rows."""
    reads = sheets.successful(grids, "Order").select(
        "fetch_id", "spreadsheet_key", "fetched_at", sheets.data_row_count(F.col("_values")).alias("_n"))
    w = Window.partitionBy("spreadsheet_key").orderBy("fetched_at", "fetch_id")
    prev = reads.select("fetch_id", F.coalesce(F.lag("_n").over(w), F.lit(0)).alias("prev_rows"))
    rows = sheets.typed_rows(grids, "Order", sheets.ORDER_SHEET)
    return rows.join(prev, "fetch_id").filter(F.col("row_no") > F.col("prev_rows")).drop("prev_rows")


def sheet_snapshot_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows of each sheet read beyond what the workbook's previous read held."""
    return new_sheet_rows(tables.sheet_grids(spark, tables_dir))


def json_records_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write typed order rows as JSON records with explicit nulls, read them back typed."""
    lines = tables.order_lines(spark, tables_dir).select("line_no", *S.ORDER_COLUMNS)
    path = path or new_job_dir(spark, "json-records")
    write_json_records(lines, path)
    schema = S.ORDER_LINES.__class__([f for f in S.ORDER_LINES.fields if f.name != "landed_at"])
    return read_json_records(spark, path, schema)


def load_sales_tables(spark: SparkSession, tables_dir: str, source: str = "files") -> dict[str, DataFrame]:
    """The typed order, menu and promotion tables from one source kind.

    The source kind is validated before anything is read. 'files' reads the landed
    tables; 'sheets' reads the spreadsheet payloads (rows of every successful read,
    source order kept as fetch and row position); 'database' needs a JDBC URL and is
    read with ``kedai.sources.files.read_jdbc_table``.
    """
    if source not in SOURCE_KINDS:
        raise ValueError(f"unknown source kind {source!r}; expected one of {SOURCE_KINDS}")
    if source == "files":
        return {"order": tables.order_lines(spark, tables_dir),
                "menu": tables.menu_prices(spark, tables_dir),
                "promotion": tables.promotions(spark, tables_dir)}
    if source == "sheets":
        grids = tables.sheet_grids(spark, tables_dir)
        seq = (F.col("fetch_id") * F.lit(1 << 24) + F.col("row_no")).alias("line_no")
        out = {}
        for name, sheet, layout in [("order", "Order", sheets.ORDER_SHEET), ("menu", "Menu", sheets.MENU_SHEET),
                                    ("promotion", "Promotion", sheets.PROMOTION_SHEET)]:
            rows = sheets.typed_rows(grids, sheet, layout)
            out[name] = rows.select(seq, *layout.keys())
        return out
    raise ValueError("source kind 'database' needs a JDBC connection; see read_jdbc_table")


DATE_COLUMN = {"order": "sales_date", "menu": "effective_date", "promotion": "start_date"}


def ingest_sales_tables(spark: SparkSession, tables_dir: str, source: str = "files") -> DataFrame:
    """Row and NULL-date counts of the three typed tables loaded from ``source``."""
    loaded = load_sales_tables(spark, tables_dir, source)
    out = None
    for name, df in loaded.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(F.col(DATE_COLUMN[name]).isNull()).alias("n_null_dates")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_null_dates")
        out = part if out is None else out.unionByName(part)
    return out
