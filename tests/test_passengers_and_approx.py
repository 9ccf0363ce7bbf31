"""Passenger imputation against SQL; approximate jobs against exact brute-force answers."""

import math
import os
import tempfile

import duckdb

from kedai.jobs import approx, passengers, passengers_sql
from kedai.operators.impute import fill_medians
from tests.oracle import assert_same, duckdb_rows


def test_passenger_median_impute_matches_sql(spark, odd_dir):
    assert_same(passengers.passenger_median_impute(spark, odd_dir), passengers_sql.PASSENGER_MEDIAN_IMPUTE_SQL, odd_dir)


def test_passenger_export_has_unnamed_index_header(spark, small_dir):
    out = tempfile.mkdtemp(prefix="kedai-px-")
    passengers.passenger_median_impute(spark, small_dir, out).count()
    parts = [f for f in os.listdir(out) if f.startswith("part")]
    assert parts
    for p in parts:
        with open(os.path.join(out, p)) as fh:
            assert fh.readline().strip() == ",Age,Fare,Parch,Pclass,SibSp,Survived"


def test_upper_median_literals(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    assert [r.x for r in fill_medians(df, ["x"]).collect()] == [1, 2, 3, 4, 3]
    neg = spark.createDataFrame([(-9,), (-8,), (1,), (5,), (None,)], "x long")
    assert [r.x for r in fill_medians(neg, ["x"]).collect()][-1] == 1
    empty = spark.createDataFrame([(None,), (None,)], "x long")
    assert [r.x for r in fill_medians(empty, ["x"]).collect()] == [None, None]
    nan = spark.createDataFrame([(float("nan"),), (2.0,), (None,), (7.0,)], "x double")
    assert [r.x for r in fill_medians(nan, ["x"]).collect()] == [7.0, 2.0, 7.0, 7.0]


def test_approx_median_within_rank_bounds(spark, small_dir):
    got = passengers.approx_median_impute(spark, small_dir)
    _, rows = duckdb_rows("SELECT Age, Fare, Parch, Pclass, SibSp, Survived FROM passengers ORDER BY PassengerId",
                          small_dir)
    got_rows = sorted(got.collect(), key=lambda r: r.row_index)
    assert len(got_rows) == len(rows)
    for j, c in enumerate(["Age", "Fare", "Parch", "Pclass", "SibSp", "Survived"]):
        vals = [r[j] for r in rows if r[j] is not None and not (isinstance(r[j], float) and math.isnan(r[j]))]
        n = len(vals)
        fills = {got_rows[i][c] for i, r in enumerate(rows)
                 if r[j] is None or (isinstance(r[j], float) and math.isnan(r[j]))}
        assert len(fills) <= 1
        for m in fills:
            assert sum(v < m for v in vals) <= n // 2 + 0.01 * n
            assert sum(v <= m for v in vals) >= n // 2 + 1 - 0.01 * n


def test_approx_distinct_orders_within_five_percent(spark, small_dir):
    got = {r.sales_date: r.approx_orders for r in approx.approx_daily_distinct_orders(spark, small_dir).collect()}
    from kedai.jobs.sales_sql import TYPED_ORDER_LINES_CTE
    _, exact = duckdb_rows("WITH " + TYPED_ORDER_LINES_CTE + " SELECT sales_date, count(DISTINCT order_id) FROM ol "
                           "WHERE sales_date IS NOT NULL AND order_id IS NOT NULL GROUP BY 1", small_dir)
    assert len(got) == len(exact)
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, small_dir):
    from kedai.jobs.cleaning_sql import CLEAN_ORDERS_ISOLATE_SQL
    _, rows = duckdb_rows(CLEAN_ORDERS_ISOLATE_SQL, small_dir)
    by_item = {}
    for r in rows:
        by_item.setdefault(r[2], []).append(r[3])
    got = approx.approx_item_quantity_quantiles(spark, small_dir).collect()
    assert len(got) == len(by_item)
    for g in got:
        vals = by_item[g.menu_id]
        n = len(vals)
        for q, v in [(0.5, g.p50), (0.9, g.p90), (0.99, g.p99)]:
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_top_items_threshold(spark, small_dir):
    _, rows = duckdb_rows("SELECT menu_id, count(*) FROM order_lines WHERE menu_id IS NOT NULL GROUP BY 1", small_dir)
    n = sum(c for _, c in rows)
    got = {r.menu_id: r.approx_lines for r in approx.approx_top_items(spark, small_dir).collect()}
    for m, c in rows:
        if c >= 0.01 * n:
            assert abs(got[m] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert m not in got


def test_sampled_profile_within_bound(spark, small_dir):
    from kedai.jobs.sales_sql import TYPED_ORDER_LINES_CTE
    got = approx.sampled_quality_profile(spark, small_dir).collect()
    _, tot = duckdb_rows("WITH " + TYPED_ORDER_LINES_CTE + " SELECT count(*), "
                         "count(*) FILTER (WHERE quantity IS NULL), count(*) FILTER (WHERE quantity < 0) FROM ol",
                         small_dir)
    n, nm, nn = tot[0]
    q = [r for r in got if r.column_name == "quantity"][0]
    m = q.sample_rows
    assert m > 0 and len(got) == 4
    for pct, k in [(q.pct_missing, nm), (q.pct_negative, nn)]:
        p = k / n
        assert abs(pct - 100 * p) <= 400 * math.sqrt(p * (1 - p) / m) + 0.5


def _brute_trim(rows):
    alive = dict(rows)
    removed = {}
    r = 0
    while alive:
        r += 1
        vals = list(alive.values())
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
        if sd == 0:
            break
        out = [k for k, v in alive.items() if abs((v - mean) / sd) > 3]
        if not out:
            break
        for k in out:
            removed[k] = (alive.pop(k), r)
    return removed


def test_iterative_trim_matches_brute_force(spark, small_dir):
    _, rows = duckdb_rows("SELECT line_no, quantity FROM order_lines WHERE quantity IS NOT NULL", small_dir)
    expected = _brute_trim(rows)
    got = {r.line_no: (r.quantity, r.round) for r in approx.iterative_outlier_trim(spark, small_dir).collect()}
    assert got == expected and len(got) > 0


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]
