import datetime as dt

import pytest

from kedai import schemas as S
from kedai.plans import cleaning, staging as plans
from kedai.sources import tables
from kedai.streaming import staging


def test_mart_catches_up_after_a_stop_before_its_refresh(spark, small_dir, tmp_path, monkeypatch):
    """Load days staged just before a stop reach the mart on restart, as if nothing had happened."""
    menu = plans.staged_menu(cleaning.clean_menu_isolate(tables.menu_prices(spark, small_dir)))
    promos = plans.staged_promotions(cleaning.clean_promotions(tables.promotions(spark, small_dir)))
    landing = str(tmp_path / "landing")
    lines = tables.raw_order_lines(spark, small_dir).where("landed_at < '2021-03-01'")
    assert lines.columns == S.RAW_ORDER_LINES.fieldNames()
    lines.coalesce(1).write.parquet(landing)

    def run(name):
        root = str(tmp_path / name)
        staging.stream_stage_orders(spark, landing, root, f"{root}/checkpoint", menu=menu, promos=promos)
        return staging.daily_mart_table(spark, root)

    def stop(*_args):
        raise RuntimeError("stopped before the refresh")

    expected = sorted(run("whole").current().collect())
    with monkeypatch.context() as patched:
        patched.setattr(staging, "refresh_daily_mart", stop)
        with pytest.raises(Exception, match="stopped before the refresh"):
            run("stopped")
    mart = run("stopped")
    assert expected and sorted(mart.current().collect()) == expected
    assert all(dt.date.fromisoformat(d) for d in mart.committed_batches())
