"""Whole-table ordered computations split into range buckets.

A window with no partition key runs in one task. These operators instead cut the
order column into ranges of about equal size, do the ordered work inside each range in
parallel, and stitch ranges together with a tiny per-range table (carries or
offsets) that is broadcast back. The per-range table has one row per bucket.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

LEAST_BUCKETS = 64


def _bucket_number(df: DataFrame, buckets: int | None) -> int:
    """``buckets``, or by default as many as the session has shuffle partitions, so work spreads over a larger cluster."""
    return buckets or max(LEAST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_range_bucket(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """``df`` with its range of ``order_col`` as ``_b``: 0 for the lowest values and NULL, then upwards.

    Ranges are cut at approximate quantiles, found in one pass, so all hold about as many rows
    however the values are spread. Equal values share a range.
    """
    buckets = _bucket_number(df, buckets)
    value = F.col(order_col).cast("double")
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(value, shares, 20 * buckets)).first()[0] if shares else None
    cuts = sorted({c for c in cuts or [] if math.isfinite(c)})
    if not cuts:
        return df.withColumn("_b", F.lit(0))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_v", outputCol="_r", handleInvalid="keep")
    ranged = ranges.transform(df.withColumn("_v", value))
    return ranged.withColumn("_b", F.when(F.col("_v").isNull(), 0).otherwise(F.col("_r").cast("int"))).drop("_v", "_r")


def fill_forward_global(df: DataFrame, order_col: str, value: str,
                        buckets: int | None = None) -> DataFrame:
    """Fill a NULL ``value`` from the nearest earlier non-NULL row of the whole table
    by ``order_col``. Leading NULLs stay NULL."""
    b = with_range_bucket(df, order_col, buckets)
    w = (Window.partitionBy("_b").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = b.withColumn("_in", F.last(F.col(value), ignorenulls=True).over(w))
    # One row per bucket: its last non-NULL value, then the value carried into it
    # from the nearest earlier bucket that has one.
    per_bucket = b.groupBy("_b").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_col))).alias("_last"))
    carry_all = per_bucket.select("_b", F.last("_last", ignorenulls=True).over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    out = inside.join(F.broadcast(carry_all), "_b", "left")
    return out.withColumn(value, F.coalesce(F.col("_in"), F.col("_carry"))).select(*df.columns)


def global_row_index(df: DataFrame, order_cols: Sequence[str], index_col: str = "row_index",
                     start: int = 0, buckets: int | None = None) -> DataFrame:
    """Add ``index_col`` = ``start`` + 0-based position of each row in ``order_cols`` order.

    The first order column is cut into ranges; the count of each range gives its
    offset, so positions are exact and contiguous without a single-task sort.
    """
    b = with_range_bucket(df, order_cols[0], buckets)
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("_b").orderBy(*order_cols)
    ranked = b.withColumn("_rn", F.row_number().over(w))
    out = ranked.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    return out.withColumn(index_col, (F.col("_off") + F.col("_rn") - 1 + F.lit(start)).cast("bigint")
                          ).select(index_col, *df.columns)


def hashed_dense_ids(df: DataFrame, key_cols: Sequence[str], start: Column | int,
                     id_col: str = "id", buckets: int | None = None) -> DataFrame:
    """Give each row a distinct id in start+1 .. start+n, spread over hash buckets.

    Deterministic for a given input, so a recomputed task assigns the same ids.
    ``key_cols`` must identify rows uniquely.
    """
    b = df.withColumn("_b", F.pmod(F.xxhash64(*key_cols), F.lit(_bucket_number(df, buckets))))
    counts = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(*key_cols)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = ranked.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    return out.withColumn(id_col, (start_col + F.col("_off") + F.col("_rn")).cast("bigint")
                          ).drop("_b", "_off", "_rn", "_n")
