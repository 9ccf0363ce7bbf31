"""Approximate and sampled statistics over order lines, plus iterative outlier trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kedai.operators import quality
from kedai.plans import cleaning
from kedai.sources import tables

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per sale day, from a mergeable sketch per task."""
    lines = tables.order_lines(spark, tables_dir).filter(
        F.col("sales_date").isNotNull() & F.col("order_id").isNotNull())
    return lines.groupBy("sales_date").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("bigint").alias("approx_orders"))


def approx_item_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50th, 90th and 99th percentile of quantity per item over cleaned lines."""
    lines = cleaning.clean_orders_isolate(tables.order_lines(spark, tables_dir))
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = lines.groupBy("menu_id").agg(q.alias("_q"))
    return g.select("menu_id", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_items(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all lines with a menu_id, with their line counts.

    Per-item counts are partially aggregated in every task before the shuffle, so
    the counts are exact at the cost of one row per distinct item.
    """
    lines = tables.order_lines(spark, tables_dir).filter(F.col("menu_id").isNotNull())
    total = lines.agg(F.count(F.lit(1)).alias("n")).scalar()
    g = lines.groupBy("menu_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return g.filter(F.col("approx_lines") >= F.lit(share) * total)


def sampled_quality_profile(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """Missing and negative rates per order column estimated from a random row sample.

    A row is drawn by a hash of its position and the seed, so the sample is the same on any cluster.
    """
    lines = tables.order_lines(spark, tables_dir)
    draw = F.pmod(F.xxhash64("line_no", F.lit(seed)), F.lit(1_000_000))
    s = lines.where(draw < round(fraction * 1_000_000))
    cols = ["order_id", "menu_id", "quantity", "sales_date"]
    aggs = [F.count(F.lit(1)).alias("_m")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"mi__{c}"))
        neg = F.col(c) < 0 if c != "sales_date" else F.lit(False)
        aggs.append(F.count_if(F.coalesce(neg, F.lit(False))).alias(f"ne__{c}"))
    a = s.agg(*aggs)
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"mi__{c}").alias("_mi"),
                               F.col(f"ne__{c}").alias("_ne")) for c in cols])
    out = a.select("_m", F.explode(items).alias("_e")).select("_m", "_e.*")
    def pct(c: str):
        return F.when(F.col("_m") > 0, 100.0 * F.col(c) / F.col("_m"))

    return out.select("column_name", F.col("_m").alias("sample_rows"), pct("_mi").alias("pct_missing"),
                      pct("_ne").alias("pct_negative"))


def trim_rounds(values: DataFrame, value_col: str) -> list[tuple[float, float]]:
    """Mean and population deviation of each trimming round over a (value, count) histogram.

    Round r keeps values inside all earlier rounds' bands; it stops after a round
    that removes nothing or whose deviation is 0. Each round is one small
    aggregation over the histogram, whose size is the number of distinct values.
    """
    rounds: list[tuple[float, float]] = []
    remaining = values
    while True:
        st = remaining.agg(
            (F.sum(F.col(value_col).cast("double") * F.col("_n")) / F.sum("_n")).alias("mean")).first()
        if st is None or st["mean"] is None:
            break
        mean = st["mean"]
        sd = remaining.agg(F.sqrt(F.sum(F.col("_n") * F.pow(F.col(value_col).cast("double") - F.lit(mean), 2))
                                  / F.sum("_n")).alias("sd")).first()["sd"]
        if not sd:
            break
        out = F.abs((F.col(value_col).cast("double") - F.lit(mean)) / F.lit(sd)) > quality.Z_LIMIT
        rounds.append((mean, sd))
        if remaining.filter(out).isEmpty():
            break
        remaining = remaining.filter(~out)
    return rounds


def iterative_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity outliers removed round by round, each row with the round that removed it."""
    from kedai.session import ensure_checkpoint_dir
    lines = tables.order_lines(spark, tables_dir).filter(F.col("quantity").isNotNull())
    ensure_checkpoint_dir(spark)
    hist = lines.groupBy("quantity").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    rounds = trim_rounds(hist, "quantity")
    x = F.col("quantity").cast("double")
    which = None
    for r, (mean, sd) in enumerate(rounds, start=1):
        hit = F.abs((x - F.lit(mean)) / F.lit(sd)) > quality.Z_LIMIT
        which = F.when(hit, F.lit(r)) if which is None else which.when(hit, F.lit(r))
    if which is None:
        return lines.select("line_no", "quantity", F.lit(None).cast("int").alias("round")).filter(F.lit(False))
    return lines.select("line_no", "quantity", which.cast("int").alias("round")).filter(F.col("round").isNotNull())
