"""Exact medians and whole-table order, on values spread unevenly."""

import random

import pytest
from pyspark.sql import functions as F

from kedai.operators.impute import fill_medians, upper_median
from kedai.operators.ordered import fill_forward_global, global_row_index, with_range_bucket


@pytest.mark.parametrize("kind, values", [
    ("long", [random.Random(1).randrange(10**12) for _ in range(3000)]),
    ("double", [random.Random(2).gauss(0, 1) ** 9 for _ in range(2001)] + [float("nan")] * 50),
    ("long", [7] * 900 + list(range(1000)) + [2**60 + i for i in range(200)])])
def test_median_is_the_sorted_one_however_few_values_are_listed(spark, kind, values):
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)] * 9, f"x {kind}")
    known = sorted(v for v in values if v == v)
    assert upper_median(rows, "x") == upper_median(rows, "x", listed=20) == known[len(known) // 2]


def test_median_of_no_values_fills_nothing(spark):
    rows = spark.createDataFrame([(None, 1), (None, None), (None, 4)], "x double, y int")
    assert [tuple(r) for r in fill_medians(rows, ["x", "y"]).collect()] == [(None, 1), (None, 4), (None, 4)]
    assert upper_median(rows.limit(0), "y") is None


def test_one_extreme_id_does_not_fill_one_range(spark):
    rows = spark.range(5000).union(spark.createDataFrame([(2**60,), (-2**60,)], "id long"))
    sizes = [r["count"] for r in with_range_bucket(rows, "id", 50).groupBy("_b").count().collect()]
    assert len(sizes) == 50 and max(sizes) < 250
    found = global_row_index(rows, ["id"]).orderBy("row_index").collect()
    assert [r.row_index for r in found] == list(range(5002)) and [r.id for r in found] == sorted(r.id for r in found)
    gaps = rows.withColumn("v", F.when(F.col("id") % 1000 == 3, F.col("id")))
    filled = {r.id: r.v for r in fill_forward_global(gaps, "id", "v").collect()}
    assert filled[-2**60] is None and filled[2] is None and filled[1002] == 3 and filled[4999] == filled[2**60] == 4003
