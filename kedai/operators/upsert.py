"""Set-based upserts: merge a batch into a target table on a key.

A batch is first reduced to its last row per key (by a sequence column), so a key
repeated inside one batch behaves as if its rows were applied one after another.
Keys match NULL to NULL, so replaying a batch is idempotent. Nothing is deleted.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from kedai.operators.ordered import hashed_dense_ids
from kedai.operators.rows import keep_last
from kedai.session import ensure_checkpoint_dir


def last_per_key(batch: DataFrame, keys: Sequence[str], values: Sequence[str], seq: str) -> DataFrame:
    return keep_last(batch.select(*keys, *values, seq), keys, seq).drop(seq)


def merge(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], values: Sequence[str],
          seq: str, id_col: str | None = None, buckets: int | None = None, id_start: int | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys``: new keys are inserted, known keys
    take the batch's ``values``. With ``id_col``, new keys get ids above ``id_start``
    (default: the target's largest id) and known keys keep theirs."""
    incoming = last_per_key(batch, keys, values, seq)
    if target is None:
        out = incoming
        if id_col:
            out = hashed_dense_ids(out, keys, id_start or 0, id_col, buckets).select(id_col, *keys, *values)
        return out
    t = target.select(*([id_col] if id_col else []), *keys, *values).withColumn("_t", F.lit(True))
    b = incoming.select(*[F.col(c).alias("_b_" + c) for c in incoming.columns], F.lit(True).alias("_b"))
    j = t.join(b, _null_safe(keys), "full_outer")
    has_b = F.coalesce(F.col("_b"), F.lit(False))
    cols = [F.coalesce(F.col(k), F.col("_b_" + k)).alias(k) for k in keys]
    cols += [F.when(has_b, F.col("_b_" + v)).otherwise(F.col(v)).alias(v) for v in values]
    if not id_col:
        return j.select(*cols)
    # Known and new rows are read apart, and new ones twice to number them; stored, the join runs once.
    ensure_checkpoint_dir(target.sparkSession)
    merged = j.select(F.col(id_col), *cols).checkpoint()
    known = merged.filter(F.col(id_col).isNotNull())
    fresh = merged.filter(F.col(id_col).isNull()).drop(id_col)
    top = id_start if id_start is not None else target.agg(
        F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
    fresh = hashed_dense_ids(fresh, keys, top, id_col, buckets)
    return known.unionByName(fresh.select(id_col, *keys, *values))


def _null_safe(keys: Sequence[str]) -> Column:
    """Target key == batch key (prefixed ``_b_``), NULL matching NULL."""
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_b_" + k))
        cond = c if cond is None else cond & c
    return cond


def merge_keep_first(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                     kept: Sequence[str], updated: Sequence[str], seq: str) -> DataFrame:
    """Upsert on ``keys`` where ``kept`` columns keep their inserted values and
    ``updated`` columns take the latest row's values."""
    agg = batch.groupBy(*keys).agg(
        F.min_by(F.struct(*kept), F.col(seq)).alias("_first"),
        F.max_by(F.struct(*updated), F.col(seq)).alias("_last"))
    incoming = agg.select(*keys, "_first.*", "_last.*")
    if target is None:
        return incoming.select(*keys, *kept, *updated)
    t = target.select(*keys, *kept, *updated).withColumn("_t", F.lit(True))
    b = incoming.select(*[F.col(c).alias("_b_" + c) for c in incoming.columns], F.lit(True).alias("_b"))
    j = t.join(b, _null_safe(keys), "full_outer")
    has_t = F.coalesce(F.col("_t"), F.lit(False))
    has_b = F.coalesce(F.col("_b"), F.lit(False))
    cols = [F.coalesce(F.col(k), F.col("_b_" + k)).alias(k) for k in keys]
    cols += [F.when(has_t, F.col(c)).otherwise(F.col("_b_" + c)).alias(c) for c in kept]
    cols += [F.when(has_b, F.col("_b_" + c)).otherwise(F.col(c)).alias(c) for c in updated]
    return j.select(*cols)


def change_actions(target: DataFrame, batch_last: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """What merging ``batch_last`` (one row per key) does to each of its keys:
    'insert', 'update' (another value) or 'unchanged' (same value, NULL equal to NULL)."""
    t = target.select(*keys, F.col(value).alias("old_" + value), F.lit(True).alias("_t"))
    b = batch_last.select(*[F.col(k).alias("_b_" + k) for k in keys],
                          F.col(value).alias("new_" + value))
    j = b.join(t, _null_safe(keys), "left")
    act: Column = (F.when(F.col("_t").isNull(), F.lit("insert"))
                    .when(F.col("old_" + value).eqNullSafe(F.col("new_" + value)), F.lit("unchanged"))
                    .otherwise(F.lit("update")))
    return j.select(*[F.col("_b_" + k).alias(k) for k in keys], act.alias("action"),
                    F.col("old_" + value), F.col("new_" + value))
