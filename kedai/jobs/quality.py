"""Quality report, quarantine and outlier jobs over the typed raw sales tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai import schemas as S
from kedai.operators import quality
from kedai.plans import cleaning
from kedai.session import new_job_dir
from kedai.sinks.files import append_findings, read_quarantine, write_quarantine
from kedai.sources import tables


def typed_sales_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three typed raw sales tables the quality checks read, by table name."""
    return {
        "order": tables.order_lines(spark, tables_dir).select(*cleaning.ORDER_OUT),
        "menu": tables.menu_prices(spark, tables_dir),
        "promotion": tables.promotions(spark, tables_dir),
    }


CHECKS = {
    "order": (S.ORDER_COLUMNS, S.ORDER_NUMERIC, S.ORDER_DUPLICATE_KEY),
    "menu": (S.MENU_COLUMNS, S.MENU_NUMERIC, S.MENU_DUPLICATE_KEY),
    "promotion": (S.PROMOTION_COLUMNS, S.PROMOTION_NUMERIC, S.PROMOTION_DUPLICATE_KEY),
}


def quality_findings(typed: dict[str, DataFrame], first_only: bool = False) -> DataFrame:
    out = None
    for name, df in typed.items():
        data, numeric, dup = CHECKS[name]
        f = quality.profile(df, name, data, numeric, dup, first_only=first_only)
        out = f if out is None else out.unionByName(f)
    return out


def quarantine(typed: dict[str, DataFrame], include_duplicates: bool = False) -> dict[str, DataFrame]:
    """Flagged rows per table. By default duplicates alone never flag a row;
    ``include_duplicates`` also quarantines every row whose duplicate key repeats."""
    return {name: quality.flag_rows(df, CHECKS[name][0], CHECKS[name][1],
                                    CHECKS[name][2] if include_duplicates else None)
            for name, df in typed.items()}


def quality_report(spark: SparkSession, tables_dir: str, findings_dir: str | None = None,
                   run_ts: dt.datetime | None = None) -> DataFrame:
    """Duplicate, missing, negative and outlier counts per table and column.

    Findings are appended, stamped with the run's date and time, to
    ``findings_dir`` (a fresh folder under the shared folder by default). The
    input tables are only read.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    findings_dir = findings_dir or new_job_dir(spark, "findings")
    run_id = uuid.uuid4().hex
    append_findings(quality_findings(typed_sales_tables(spark, tables_dir)), findings_dir, run_ts, run_id)
    stored = spark.read.parquet(findings_dir).filter(F.col("run_id") == run_id)
    return stored.select("table_name", "check_name", "column_name", "severity", "n_rows", "pct")


def quarantine_flagged_rows(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None,
                            run_date: dt.date | None = None) -> DataFrame:
    """Copy flagged raw rows to a per-table, per-run-date CSV quarantine; return (table_name, line_no)."""
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    quarantine_dir = quarantine_dir or new_job_dir(spark, "quarantine")
    out = None
    for name, flagged in quarantine(typed_sales_tables(spark, tables_dir)).items():
        path = write_quarantine(flagged, quarantine_dir, name, run_date)
        back = read_quarantine(spark, path).select(
            F.lit(name).alias("table_name"), F.col("line_no").cast("bigint").alias("line_no"))
        out = back if out is None else out.unionByName(back)
    return out


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows with an outlier in any numeric column, with the flagging z-score."""
    lines = tables.order_lines(spark, tables_dir)
    return quality.outlier_cells(lines, "line_no", S.ORDER_NUMERIC)


PASSENGER_PROFILED = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]


def profile_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, negative and outlier counts for each numeric passenger column."""
    p = tables.passengers(spark, tables_dir)
    stats = quality.column_stats(p, PASSENGER_PROFILED)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in PASSENGER_PROFILED:
        aggs += [F.count_if(quality.missing(p, c)).alias(f"m__{c}"),
                 F.count_if(F.coalesce(F.col(c) < 0, F.lit(False))).alias(f"n__{c}"),
                 F.count_if(quality.is_outlier(p, c, stats)).alias(f"o__{c}")]
    a = p.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("n_missing"),
                               F.col(f"n__{c}").alias("n_negative"), F.col(f"o__{c}").alias("n_outliers"))
                      for c in PASSENGER_PROFILED])
    out = a.select("_total", F.explode(items).alias("_e")).select("_total", "_e.*")
    return out.select("column_name", "n_missing", "n_negative", "n_outliers",
                      (100.0 * F.col("n_missing") / F.col("_total")).alias("pct_missing"))
