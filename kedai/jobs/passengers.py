"""Passenger median imputation: keep six numeric columns, fill gaps, export with a row index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kedai import schemas as S
from kedai.operators.impute import approx_median_fills, fill_medians, fill_with
from kedai.operators.ordered import global_row_index
from kedai.session import new_job_dir
from kedai.sinks.files import read_indexed_csv, write_indexed_csv
from kedai.sources import tables

EXPORT_SCHEMA = T.StructType([T.StructField("row_index", T.LongType())] + [
    T.StructField(c, T.DoubleType() if c in ("Age", "Fare") else T.LongType()) for c in S.PASSENGER_NUMERIC])


def numeric_passengers(p: DataFrame) -> DataFrame:
    """Row index by PassengerId (the source order), then the six numeric columns."""
    return global_row_index(p.select("PassengerId", *S.PASSENGER_NUMERIC), ["PassengerId"]) \
        .select("row_index", *S.PASSENGER_NUMERIC)


def impute_and_export(spark: SparkSession, imputed: DataFrame, export_dir: str | None) -> DataFrame:
    export_dir = export_dir or new_job_dir(spark, "passengers-export")
    write_indexed_csv(imputed, export_dir, ["row_index"])
    return read_indexed_csv(spark, export_dir, EXPORT_SCHEMA)


def passenger_median_impute(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Fill each numeric column's NULL/NaN with its upper median, export as indexed CSV, read back."""
    base = numeric_passengers(tables.passengers(spark, tables_dir))
    return impute_and_export(spark, fill_medians(base, S.PASSENGER_NUMERIC), export_dir)


def approx_median_impute(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """As passenger_median_impute with approximate medians (bounded memory per column)."""
    base = numeric_passengers(tables.passengers(spark, tables_dir))
    fills = approx_median_fills(base, S.PASSENGER_NUMERIC)
    return impute_and_export(spark, fill_with(base, fills, S.PASSENGER_NUMERIC), export_dir)
