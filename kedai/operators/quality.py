"""Data-quality checks: duplicate keys, missing values, negatives and z-score outliers.

Counts for all columns of a table come from one aggregation; outlier tests use the
table's mean and population deviation, computed once as a scalar subquery.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, FloatType

from kedai.operators.rows import any_of

Z_LIMIT = 3.0

# Finding kinds and their severities.
SEVERITY = {"duplicate": "WARNING", "missing": "WARNING", "negative": "ERROR", "outlier": "INFO"}


def missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN in a floating column."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _present(df: DataFrame, c: str) -> Column:
    return F.when(~missing(df, c), F.col(c).cast("double"))


def column_stats(df: DataFrame, cols: Sequence[str], propagate_nulls: bool = False) -> Column:
    """Scalar subquery: struct of mean and population deviation per column (over present values).

    With ``propagate_nulls`` a column holding any missing value gets no deviation,
    so it reports no outliers, as a check over raw values with NULLs would.
    """
    parts = []
    for c in cols:
        x = _present(df, c)
        sd = F.stddev_pop(x)
        if propagate_nulls:
            sd = F.when(F.count_if(missing(df, c)) == 0, sd)
        parts += [F.avg(x).alias(f"{c}__mean"), sd.alias(f"{c}__sd")]
    return df.agg(F.struct(*parts).alias("s")).scalar()


def z_score(df: DataFrame, c: str, stats: Column) -> Column:
    """(x - mean) / deviation; NULL for missing values or a zero deviation."""
    sd = stats[f"{c}__sd"]
    return F.when(sd > 0, (_present(df, c) - stats[f"{c}__mean"]) / sd)


def is_outlier(df: DataFrame, c: str, stats: Column) -> Column:
    return F.coalesce(F.abs(z_score(df, c, stats)) > Z_LIMIT, F.lit(False))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> Column:
    """Scalar subquery: rows whose key repeats, every member counted; NULL keys match."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("d")).scalar()


def profile(df: DataFrame, table_name: str, data_cols: Sequence[str], numeric_cols: Sequence[str],
            duplicate_key: Sequence[str] | None, first_only: bool = False,
            propagate_nulls: bool = False) -> DataFrame:
    """Findings of one table: (table_name, check_name, column_name, severity, n_rows, pct).

    One row per non-zero count; pct = 100 x n_rows / table rows. With
    ``first_only`` the negative and outlier checks report only their first
    offending column, as a check that stops at the first problem would;
    ``propagate_nulls`` disables outliers in columns with missing values.
    """
    stats = column_stats(df, numeric_cols, propagate_nulls)
    counts = [F.count(F.lit(1)).alias("_total")]
    entries = []
    for c in data_cols:
        counts.append(F.count_if(missing(df, c)).alias(f"m__{c}"))
        entries.append(("missing", c, f"m__{c}"))
    for c in numeric_cols:
        counts.append(F.count_if(F.coalesce(F.col(c) < 0, F.lit(False))).alias(f"n__{c}"))
        entries.append(("negative", c, f"n__{c}"))
    for c in numeric_cols:
        counts.append(F.count_if(is_outlier(df, c, stats)).alias(f"o__{c}"))
        entries.append(("outlier", c, f"o__{c}"))
    agg = df.agg(*counts)
    if duplicate_key:
        agg = agg.withColumn("d__key", duplicate_rows(df, duplicate_key))
        entries.insert(0, ("duplicate", ",".join(duplicate_key), "d__key"))
    items = F.array(*[F.struct(F.lit(k).alias("check_name"), F.lit(c).alias("column_name"),
                               F.lit(SEVERITY[k]).alias("severity"), F.col(a).cast("bigint").alias("n_rows"))
                      for k, c, a in entries])
    out = agg.select("_total", F.posexplode(items).alias("_pos", "_e")).select("_total", "_pos", "_e.*")
    out = out.filter(F.col("n_rows") > 0)
    if first_only:
        out = out.withColumn("_first", F.min("_pos").over(Window.partitionBy("check_name")))
        out = out.filter(F.col("check_name").isin("missing", "duplicate") | (F.col("_pos") == F.col("_first")))
    return out.select(F.lit(table_name).alias("table_name"), "check_name", "column_name", "severity",
                      "n_rows", (100.0 * F.col("n_rows") / F.col("_total")).alias("pct"))


def flag_rows(df: DataFrame, data_cols: Sequence[str], numeric_cols: Sequence[str],
              duplicate_key: Sequence[str] | None = None) -> DataFrame:
    """Rows with a missing value, a negative number or an outlier in any column, each once.

    With ``duplicate_key``, rows whose key repeats are flagged too. Repeated keys
    are found by a partially aggregated count and joined back, so a hot key never
    gathers in one window partition.
    """
    stats = column_stats(df, numeric_cols)
    conds = ([missing(df, c) for c in data_cols]
             + [F.coalesce(F.col(c) < 0, F.lit(False)) for c in numeric_cols]
             + [is_outlier(df, c, stats) for c in numeric_cols])
    if not duplicate_key:
        return df.filter(any_of(conds))
    from kedai.operators.joins import bounded_broadcast
    repeated = (df.groupBy(*duplicate_key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                  .select(*[F.col(k).alias("_d_" + k) for k in duplicate_key], F.lit(True).alias("_dup")))
    cond = None
    for k in duplicate_key:
        c = F.col(k).eqNullSafe(F.col("_d_" + k))
        cond = c if cond is None else cond & c
    j = df.join(bounded_broadcast(repeated), cond, "left")
    flagged = j.filter(any_of(conds + [F.coalesce(F.col("_dup"), F.lit(False))]))
    return flagged.select(*df.columns)


def outlier_cells(df: DataFrame, id_col: str, numeric_cols: Sequence[str]) -> DataFrame:
    """One row per (id, column) whose |z| exceeds the limit: (id, column_name, value, z_score)."""
    stats = column_stats(df, numeric_cols)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value"),
                               z_score(df, c, stats).alias("z_score")) for c in numeric_cols])
    out = df.select(id_col, F.explode(cells).alias("_c")).select(id_col, "_c.*")
    return out.filter(F.abs(F.col("z_score")) > Z_LIMIT)


def finding_message(table: Column, check: Column, column: Column, n_rows: Column, pct: Column) -> Column:
    """One readable line per finding: table, check, column, count and percentage to three decimals."""
    return F.format_string("%s table, %s check on %s: %d rows (%.3f%%)", table, check, column, n_rows, pct)
