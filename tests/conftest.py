import datetime as dt
import decimal
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from kedai.session import build_session
    ckpt = tempfile.mkdtemp(prefix="kedai-test-ckpt-")
    s = build_session("local[4]", app_name="kedai-tests", shuffle_partitions=4,
                      checkpoint_dir=ckpt, extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if s.conf.get("spark.checkpoint.dir", None) is None:
        s.conf.set("spark.checkpoint.dir", ckpt)
    yield s


@pytest.fixture(scope="session")
def small_dir():
    from tests.oracle import data_dir
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def sales_dir(spark):
    """Small sales tables: 3000 lines that land over twelve days, three to an order."""
    from kedai import schemas as S
    folder, first = tempfile.mkdtemp(prefix="kedai-sales-"), dt.datetime(2023, 1, 1, 12, tzinfo=dt.timezone.utc)
    lines = [(i, first + dt.timedelta(days=i // 250), i // 3, i % 3, 1 + i % 5, f"2022/12/{1 + i // 300}") for i in range(3000)]
    menu = [(i, i, "brand", f"item {i}", 1000 + i, 500, dt.date(2022, 1, 1)) for i in range(3)]
    promotions = [(0, 1, dt.date(2022, 12, 3), dt.date(2022, 12, 4), decimal.Decimal("0.100"), 50)]
    for name, rows, schema in (("order_lines", lines, S.RAW_ORDER_LINES), ("menu_prices", menu, S.MENU_PRICES),
                               ("promotions", promotions, S.PROMOTIONS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
