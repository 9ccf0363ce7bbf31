"""Quality jobs against reference SQL, plus literal edge cases."""

import datetime as dt
import os
import tempfile

import pytest

from kedai.jobs import quality, quality_sql
from kedai.operators import quality as ops
from tests.oracle import assert_same

CASES = [
    (quality.quality_report, quality_sql.QUALITY_REPORT_SQL),
    (quality.quarantine_flagged_rows, quality_sql.QUARANTINE_FLAGGED_ROWS_SQL),
    (quality.outlier_rows, quality_sql.OUTLIER_ROWS_SQL),
    (quality.profile_passengers, quality_sql.PROFILE_PASSENGERS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_small(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


def test_duplicate_count_counts_every_member(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b")], "line_no long, k string")
    rows = ops.profile(df, "t", ["k"], [], ["k"]).collect()
    dup = [r for r in rows if r.check_name == "duplicate"][0]
    assert dup.n_rows == 3 and dup.pct == 75.0
    assert ops.flag_rows(df, ["k"], []).count() == 0


def test_outlier_ten_zeros_and_one_hundred(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)] + [(10, 100)], "line_no long, x long")
    cells = ops.outlier_cells(df, "line_no", ["x"]).collect()
    assert [(c.line_no, c.value) for c in cells] == [(10, 100)]
    assert abs(cells[0].z_score - 10 ** 0.5) < 1e-9
    few = spark.createDataFrame([(i, 0) for i in range(9)] + [(9, 100)], "line_no long, x long")
    assert ops.outlier_cells(few, "line_no", ["x"]).count() == 0


def test_first_only_reports_first_offending_column(spark):
    df = spark.createDataFrame([(1, -5, 3), (2, 4, -1)], "line_no long, price long, cogs long")
    full = {(r.check_name, r.column_name) for r in ops.profile(df, "m", ["price", "cogs"], ["price", "cogs"], None).collect()}
    first = {(r.check_name, r.column_name) for r in
             ops.profile(df, "m", ["price", "cogs"], ["price", "cogs"], None, first_only=True).collect()}
    assert ("negative", "cogs") in full and ("negative", "price") in full
    assert ("negative", "price") in first and ("negative", "cogs") not in first


def test_quarantine_rerun_replaces_date_and_empty_writes_header(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kedai-q-")
    day = dt.date(2024, 5, 1)
    quality.quarantine_flagged_rows(spark, small_dir, root, day)
    first = sorted(os.listdir(os.path.join(root, "order", "run_date=2024-05-01")))
    quality.quarantine_flagged_rows(spark, small_dir, root, day)
    again = [f for f in os.listdir(os.path.join(root, "order", "run_date=2024-05-01")) if f.startswith("part")]
    assert again and set(again).isdisjoint(first)
    empty = spark.createDataFrame([], "line_no long, x long")
    from kedai.sinks.files import write_quarantine
    path = write_quarantine(empty, root, "none", day)
    parts = [f for f in os.listdir(path) if f.startswith("part")]
    assert [open(os.path.join(path, p)).read() for p in parts] == ["line_no,x\n"]


def test_findings_are_stored_with_time_and_message(spark, small_dir):
    root = tempfile.mkdtemp(prefix="kedai-f-")
    ts = dt.datetime(2024, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc)
    quality.quality_report(spark, small_dir, root, ts)
    quality.quality_report(spark, small_dir, root, ts + dt.timedelta(hours=1))
    stored = spark.read.parquet(root)
    assert stored.select("logged_at").distinct().count() == 2
    row = stored.filter("check_name = 'missing'").first()
    assert row.message.startswith(f"{row.table_name} table, missing check on {row.column_name}: {row.n_rows} rows (")
    assert str(row.run_date) == "2024-03-04"


def test_quarantine_can_include_duplicates(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, None, 2), (4, None, 2), (5, "b", 3)],
                               "line_no long, k string, x long")
    assert ops.flag_rows(df, ["x"], [], None).count() == 0
    got = sorted(r.line_no for r in ops.flag_rows(df, ["x"], [], ["k"]).collect())
    assert got == [1, 2, 3, 4]


def test_propagate_nulls_disables_outliers(spark):
    rows = [(i, 0) for i in range(20)] + [(20, 100), (21, None)]
    df = spark.createDataFrame(rows, "line_no long, x long")
    plain = {(r.check_name, r.column_name): r.n_rows for r in ops.profile(df, "t", ["x"], ["x"], None).collect()}
    strict = {(r.check_name, r.column_name): r.n_rows
              for r in ops.profile(df, "t", ["x"], ["x"], None, propagate_nulls=True).collect()}
    assert plain[("outlier", "x")] == 1 and ("outlier", "x") not in strict
