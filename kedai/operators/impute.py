"""Median imputation.

The fill value is the upper median: non-missing values sorted ascending, the element
at 0-based position floor(n/2) (1, 2, 3, 4 gives 3). It is found from the count of each
distinct value, by narrowing the range of values that holds this position, so no task
and no list on the driver grows with the column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType

from kedai.operators.ordered import with_range_bucket
from kedai.session import ensure_checkpoint_dir

#: Distinct values that are brought to the driver to pick the median from.
LISTED_VALUES = 10_000


def _present(df: DataFrame, c: str) -> Column:
    """The column with NaN turned into NULL, so NaN counts as missing."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def upper_median(df: DataFrame, c: str, listed: int = LISTED_VALUES):
    """The upper median of ``c``'s non-missing values, or None if there are none.

    At most ``listed`` distinct values are looked at one by one. While there are more, they are cut
    into ranges, and the range that holds the median's position is cut again.
    """
    counts = df.select(_present(df, c).alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    found, position = counts.limit(listed + 1).collect(), None
    if len(found) > listed:
        ensure_checkpoint_dir(df.sparkSession)
        counts = counts.checkpoint()
        position = counts.agg(F.sum("n")).first()[0] // 2
    while len(found) > listed:
        ranged = with_range_bucket(counts, "value")
        for part in ranged.groupBy("_b").agg(F.sum("n").alias("n")).orderBy("_b").collect():
            if position < part.n:
                break
            position -= part.n
        counts = ranged.where(F.col("_b") == part["_b"]).drop("_b").checkpoint()
        found = counts.limit(listed + 1).collect()
    if position is None:
        position = sum(r.n for r in found) // 2
    for value, n in sorted(found):
        if position < n:
            return value
        position -= n
    return None


def median_fills(df: DataFrame, cols: Sequence[str]) -> Column:
    """Struct of each column's upper median, in its own type."""
    return F.struct(*[F.lit(upper_median(df, c)).cast(df.schema[c].dataType).alias(c) for c in cols])


def approx_median_fills(df: DataFrame, cols: Sequence[str], accuracy: int = 100000) -> Column:
    """As ``median_fills`` with ``percentile_approx``: rank error at most n/accuracy."""
    parts = []
    for c in cols:
        x = _present(df, c)
        # Rank ceil(p * n) with p just above one half is the 1-based rank floor(n/2) + 1.
        parts.append(F.percentile_approx(x.cast("double"), 0.5 + 1e-12, accuracy)
                     .cast(df.schema[c].dataType).alias(c))
    return df.agg(F.struct(*parts).alias("m")).scalar()


def fill_with(df: DataFrame, fills: Column, cols: Sequence[str]) -> DataFrame:
    """Replace missing values of ``cols`` with the matching field of ``fills``."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(_present(out, c), fills[c]))
    return out


def fill_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's missing values with its upper median; an all-missing column stays NULL."""
    return fill_with(df, median_fills(df, cols), cols)
