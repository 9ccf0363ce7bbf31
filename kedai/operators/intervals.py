"""Operators over inclusive date ranges: calendars, merged periods and overlaps."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from kedai.operators.joins import bounded_broadcast, expand_days


def day_calendar(ranges: DataFrame, start: str, end: str, day_col: str = "day") -> DataFrame:
    """One row per (range, covered day). Reversed ranges cover nothing."""
    return expand_days(ranges, start, end, day_col)


def merged_periods(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Maximal runs of consecutive days covered by at least one range.

    Gaps and islands over the ranges (not their days): a range opens a new period
    when it starts more than one day after every earlier range has ended. The
    window orders the range table, which is a dimension, not the fact data.
    """
    r = ranges.filter(F.col(start) <= F.col(end))
    w = Window.orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_reach", F.max(end).over(w))
    r = r.withColumn("_new", F.when(F.col("_reach").isNull()
                                     | (F.col(start) > F.date_add(F.col("_reach"), 1)), 1).otherwise(0))
    r = r.withColumn("_period", F.sum("_new").over(
        Window.orderBy(start, end).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return r.groupBy("_period").agg(
        F.min(start).alias("period_start"), F.max(end).alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("n_promotions")).drop("_period")


def overlapping_pairs(ranges: DataFrame, id_col: str, start: str, end: str,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Pairs (a, b), a.id < b.id, of ranges sharing at least one day.

    Two ranges overlap exactly when one starts inside the other, so each range's
    days are joined to the start days of the others: the join emits each
    overlapping pair at most twice and never a non-overlapping one.
    """
    r = ranges.filter(F.col(start) <= F.col(end)).select(id_col, start, end, *extra)
    days = expand_days(r, start, end, "_day")
    starts = r.select(*[F.col(c).alias("o_" + c) for c in r.columns])
    starts = bounded_broadcast(starts)
    hits = days.join(starts, (F.col("_day") == F.col("o_" + start)) & (F.col(id_col) != F.col("o_" + id_col)))
    a_first = F.col(id_col) < F.col("o_" + id_col)

    def pick(c: str, side_a: bool) -> F.Column:
        mine, other = F.col(c), F.col("o_" + c)
        return F.when(a_first, mine if side_a else other).otherwise(other if side_a else mine)

    cols = []
    for c in [id_col, start, end, *extra]:
        cols += [pick(c, True).alias("a_" + c), pick(c, False).alias("b_" + c)]
    pairs = hits.select(*cols).dropDuplicates([f"a_{id_col}", f"b_{id_col}"])
    lo = F.greatest(F.col("a_" + start), F.col("b_" + start))
    hi = F.least(F.col("a_" + end), F.col("b_" + end))
    return pairs.select("*", lo.alias("overlap_start"), hi.alias("overlap_end"),
                        (F.datediff(hi, lo) + 1).cast("int").alias("overlap_days"))
