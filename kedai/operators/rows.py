"""Row filters and order-dependent row selection.

"First" and "last" always mean an explicit order column (the source position),
never the physical order of a partition.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F


#: Most rows that ``partition_by`` gives one task. Sorts and aggregations hold about 1 kB for each.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Tasks that ``n_rows`` rows are spread over: one per core, and more for large tables."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def partition_by(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Hash-partition ``df``, which has about ``n_rows`` rows, so that a task's share stays the same as the table grows.

    Without a number, Spark merges partitions by their compressed size, which says little about
    the memory that narrow rows take when they are sorted and aggregated.
    """
    return df.repartition(tasks_for(df.sparkSession, n_rows), key)


def any_of(conds: Iterable[Column]) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def is_negative(df: DataFrame, cols: Sequence[str]) -> Column:
    """True where any of ``cols`` is below 0; NULL counts as not negative."""
    return any_of(F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols)


def drop_negatives(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is below 0. Zero and NULL stay."""
    return df.filter(~is_negative(df, cols))


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str, n_rows: int | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``. NULL keys match.

    An aggregation rather than a window, so no single task ever holds a whole key group.
    Of a table whose keys hardly repeat, an aggregation holds nearly every row its task reads:
    with ``n_rows``, about how many ``df`` has, rows are dealt by their keys to tasks of a
    bounded share before. Without it, every map task reduces a hot key to one row first.
    """
    if n_rows is not None:
        df = df.repartition(tasks_for(df.sparkSession, n_rows), *keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    # One max_by per column keeps fixed-width buffers, so Spark can hash-aggregate;
    # ``order_col`` is unique, so all of them pick the same row.
    picked = df.groupBy(*keys).agg(
        F.max(order_col).alias(order_col),
        *[F.max_by(F.col(c), F.col(order_col)).alias(c) for c in rest])
    return picked.select(*df.columns)


def keep_first_of_equal(df: DataFrame, data_cols: Sequence[str], order_col: str) -> DataFrame:
    """One row per group of rows equal in every data column (NULL equals NULL),
    carrying the group's smallest ``order_col``. Partially aggregated per task."""
    return (df.groupBy(*data_cols).agg(F.min(order_col).alias(order_col))
              .select(order_col, *data_cols))


def align_to_first(df: DataFrame, group: str, order_col: str, value: str) -> DataFrame:
    """Give every row of a group the ``value`` of the group's first row by ``order_col``.

    The first row's value need not be the smallest value.
    """
    w = Window.partitionBy(group)
    return df.withColumn(value, F.min_by(F.col(value), F.col(order_col)).over(w))


def fill_forward_in_group(df: DataFrame, group: str, order_col: str, value: str) -> DataFrame:
    """Fill a NULL ``value`` from the nearest earlier non-NULL row of its group.

    Rows whose group key is NULL are left as they are; each of them forms its own
    window partition, so NULL keys, however many, never gather in one task.
    """
    lone = F.when(F.col(group).isNull(), F.col(order_col))
    w = (Window.partitionBy(F.col(group), lone).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = F.last(F.col(value), ignorenulls=True).over(w)
    return df.withColumn(value, F.when(F.col(group).isNotNull(), filled).otherwise(F.col(value)))
