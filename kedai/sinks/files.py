"""File sinks. Each writes a Spark dataset (a folder of part files), so the work is
split over tasks; a header is written at the top of every part file."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from kedai.operators.ordered import global_row_index


def write_indexed_csv(df: DataFrame, path: str, order_cols, index_col: str = "row_index",
                      mode: str = "overwrite") -> None:
    """Headered CSV whose first column is an unnamed 0-based row index in ``order_cols`` order."""
    indexed = df if index_col in df.columns else global_row_index(df, order_cols, index_col)
    out = indexed.select(F.col(index_col).alias(""), *[c for c in df.columns if c != index_col])
    (out.write.mode(mode).option("header", True).option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd").csv(path))


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType, index_col: str = "row_index") -> DataFrame:
    """Read an indexed CSV back; the unnamed first column becomes ``index_col``."""
    return (spark.read.option("header", True).option("enforceSchema", True)
            .option("dateFormat", "yyyy-MM-dd").schema(schema).csv(path))


def write_quarantine(df: DataFrame, root: str, table_name: str, run_date: dt.date) -> str:
    """Write flagged rows of one table for one run date as headered CSV.

    The date's folder is overwritten, so a rerun replaces it, and an empty input
    still leaves a header-only file.
    """
    path = f"{root.rstrip('/')}/{table_name}/run_date={run_date.isoformat()}"
    (df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""').option("escape", '"').csv(path))
    return path


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows as they were written: all columns as text, line breaks and padding kept."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("emptyValue", "").csv(path))


def append_findings(findings: DataFrame, root: str, run_ts: dt.datetime, run_id: str | None = None) -> DataFrame:
    """Append findings with the run's id, date and time and a readable message; returns them as stored."""
    from kedai.operators.quality import finding_message
    findings = findings.withColumn("message", finding_message(
        F.col("table_name"), F.col("check_name"), F.col("column_name"), F.col("n_rows"), F.col("pct")))
    stamped = findings.select(
        F.lit(run_ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp").alias("logged_at"),
        F.lit(run_id or uuid.uuid4().hex).alias("run_id"), "*", F.lit(run_ts.astimezone(dt.timezone.utc).date()).alias("run_date"))
    stamped.write.mode("append").partitionBy("run_date").parquet(root)
    return stamped
