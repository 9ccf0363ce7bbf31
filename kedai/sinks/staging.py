"""Staging tables kept as immutable snapshots with a commit log.

Parquet tables cannot be merged in place, so every upsert writes the new content
of the partitions it touches into a fresh version folder and then appends one
commit record naming, for every partition, the folder that holds its current
content. Readers follow the newest record only, so a write that stops half-way
leaves files nobody reads and is never exposed. Old versions are left in place.

Layout below the table's root folder::

    _commits/        one JSON record per commit (commit, parts, max_id, batches)
    data/v=<token>/_part=<value>/part-*.parquet
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit", T.LongType()),
    T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
    T.StructField("max_id", T.LongType()),
    T.StructField("batches", T.ArrayType(T.StringType())),
])


@dataclass
class Commit:
    commit: int
    parts: dict = field(default_factory=dict)
    max_id: int = 0
    batches: list = field(default_factory=list)


class StagingInterrupted(RuntimeError):
    """Raised when a write is stopped on purpose before its commit record."""


class StagingTable:
    """One staged table: ``schema`` columns, split into partitions by ``part_of``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 part_of: Callable[[], Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part_of = part_of or (lambda: F.lit("all"))

    # -- commit log -------------------------------------------------------
    @property
    def log_dir(self) -> str:
        return f"{self.root}/_commits"

    def history(self) -> list[Commit]:
        """All commit records, oldest first (one small row per commit)."""
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(self.log_dir).collect()
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise
        commits = [Commit(r.commit, dict(r.parts or {}), r.max_id or 0, list(r.batches or [])) for r in rows]
        return sorted(commits, key=lambda c: c.commit)

    def latest(self) -> Commit | None:
        h = self.history()
        return h[-1] if h else None

    def committed_batches(self) -> list[str]:
        return [b for c in self.history() for b in c.batches]

    def _append_record(self, c: Commit) -> None:
        rec = self.spark.createDataFrame([(c.commit, c.parts, c.max_id, c.batches)], COMMIT_SCHEMA)
        rec.coalesce(1).write.mode("append").json(self.log_dir)

    # -- reading ----------------------------------------------------------
    def exists(self) -> bool:
        return self.latest() is not None

    def create_if_absent(self) -> bool:
        """Write the empty first commit unless the table exists; True if created."""
        if self.exists():
            return False
        self._append_record(Commit(0))
        return True

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The table as of the newest commit, optionally only some partitions."""
        c = self.latest()
        if c is None:
            raise FileNotFoundError(f"staging table at {self.root} does not exist")
        names = c.parts.keys() if parts is None else [p for p in parts if p in c.parts]
        return self._read_paths([c.parts[p] for p in sorted(names)])

    # -- writing ----------------------------------------------------------
    def _written_summary(self, vdir: str, id_col: str | None) -> dict:
        """Partition value -> largest id (None without ids) of a freshly written version folder."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField("_part", T.StringType())])
        try:
            df = self.spark.read.schema(schema).parquet(vdir)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return {}
            raise
        top = F.max(id_col) if id_col else F.lit(None).cast("long")
        return {str(r[0]): r[1] for r in df.groupBy("_part").agg(top.alias("m")).collect()}

    def commit_merge(self, batch: DataFrame,
                     merge: Callable[[DataFrame, DataFrame, int], DataFrame],
                     batches: Sequence[str] = (), id_col: str | None = "id",
                     before_commit: Callable[[str], None] | None = None,
                     touched: Sequence[str] | None = None) -> Commit:
        """Merge ``batch`` into the partitions it touches and commit the result.

        ``merge(target, batch, max_id)`` returns the new content of the touched
        partitions; ``max_id`` is the largest id ever issued by the table. Batches already
        named in the log are skipped, so replaying a committed batch changes nothing; a
        batch without a name is always merged. ``before_commit(folder)`` runs once the new
        version is written; if it raises, the version stays unread.
        """
        history = self.history()
        if not history:
            raise FileNotFoundError(f"staging table at {self.root} does not exist")
        prev = history[-1]
        done = {b for c in history for b in c.batches}
        todo = [b for b in batches if b not in done]
        if batches and not todo:
            return prev
        # The batch is read twice (touched partitions, then the merge); keep it
        # cached so its cleaning runs once. Lost blocks are recomputed from lineage.
        batch = batch.persist()
        if touched is None:
            touched = [r[0] for r in batch.select(self.part_of().alias("_p")).distinct().collect()]
        touched = list(touched)
        target = self._read_paths([prev.parts[p] for p in sorted(touched) if p in prev.parts])
        merged = merge(target, batch, prev.max_id)
        token = f"{prev.commit + 1:06d}-{uuid.uuid4().hex[:8]}"
        vdir = f"{self.root}/data/v={token}"
        (merged.select(*self.schema.fieldNames(), self.part_of().alias("_part"))
               .write.partitionBy("_part").parquet(vdir))
        batch.unpersist()
        if before_commit is not None:
            before_commit(vdir)
        # One pass over the new version gives both the partitions it holds and its largest id.
        written = self._written_summary(vdir, id_col)
        parts = dict(prev.parts)
        for p in touched:
            if p in written:
                parts[p] = f"{vdir}/_part={p}"
            else:
                parts.pop(p, None)
        max_id = max([prev.max_id] + [v for v in written.values() if v is not None])
        c = Commit(prev.commit + 1, parts, max_id, list(todo) if batches else [])
        self._append_record(c)
        return c
