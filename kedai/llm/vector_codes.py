"""Compresses vectors to a few bytes: every part of a vector becomes the index of a codebook's nearest entry.

Vectors are cut into equal parts, and each part position has its own codebook, fitted by rounds of
assigning and averaging. To find a part's nearest entry, the part is first put into a coarse cell of
a grid. For each cell met, a table remembers the entries that can be nearest somewhere in its box;
only their distances are computed. An entry is left out if another one is nearer in the whole box:
the least difference between the two squared distances, taken over the box, is above 0.

All arithmetic is in whole numbers, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Side of a grid cell, as a power of two. About one standard deviation of unit vectors with 64 components.
CELL_BITS = 9
CELLS_AT_ONCE = 4096
REMEMBERED_CELLS = 200_000


class Codebook:
    """Entries of one part position, and the grid cells met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}
        apart = entries[:, None] - entries
        self.apart = apart.reshape(-1, entries.shape[1])
        norms = (entries ** 2).sum(axis=1)
        self.reach = norms[:, None] - norms - ((1 << CELL_BITS) - 1) * np.abs(apart).sum(axis=2)

    def possible(self, cells: np.ndarray) -> np.ndarray:
        """Which entries (columns) no other entry beats in the whole box of each cell (rows)."""
        ends = 2 * (cells << CELL_BITS) + (1 << CELL_BITS) - 1
        lead = self.reach - (ends @ self.apart.T).reshape(len(cells), *self.reach.shape)
        return ~(lead > 0).any(axis=2)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each part, the first one of several, and the squared distance to it."""
        cells, cell = np.unique(parts >> CELL_BITS, axis=0, return_inverse=True)
        if len(self.cells) > REMEMBERED_CELLS:
            self.cells.clear()
        names = [c.tobytes() for c in cells]
        new = np.array([i for i, name in enumerate(names) if name not in self.cells], np.int64)
        for start in range(0, len(new), CELLS_AT_ONCE):
            some = new[start:start + CELLS_AT_ONCE]
            self.cells.update(zip([names[i] for i in some], self.possible(cells[some])))
        part, entry = np.nonzero(np.array([self.cells[name] for name in names])[cell.ravel()])
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(part, np.arange(len(parts))))
        hits = np.flatnonzero(distance == least[part])
        return entry[hits[np.searchsorted(part[hits], np.arange(len(parts)))]], least


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def _cut(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Whole-number components by row, part and position; vectors that are too short end in zeros."""
    values = np.zeros((len(vectors), parts * width))
    values[np.arange(parts * width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), parts, width)


def _averages(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after every entry moved to the average of the parts it is nearest to."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                values = _cut(batch.column(0), parts, width)
                for p, book in enumerate(books):
                    chosen = (book.nearest(values[:, p])[0] == np.arange(entries)[:, None]).astype(np.int64)
                    sums[p] += chosen @ values[:, p]
                    counts[p] += chosen.sum(axis=1)
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                              names=["part", "entry", "n", "sums"])

    rows = vectors.mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = rows.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    moved = codebooks.copy()
    for part, entry, n, *total in totals.collect():
        moved[part, entry] = np.array(total) // n
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks as whole numbers by part, entry and position.

    They start as the parts of the vectors with the smallest ids, fewer than ``entries`` if there
    are not as many, and take ``rounds`` of averaging over all vectors; an entry that is nearest to
    none stays. Vectors that are NULL, or hold NULL or a number that is not finite, do not count. A
    table without others gives codebooks without entries. Vectors of unequal length, or one that
    ``parts`` does not divide, end in zeros. Components must stay below about 100,000.
    """
    usable = _usable(vectors.select(F.col(vector_col).alias("vector"), F.col(id_col).alias("id")), "vector")
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = _cut(first, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        codebooks = _averages(usable.select("vector"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in place of the vector.

    ``code`` has two hexadecimal digits for each part, the index of its nearest entry; ``error`` adds
    up the squared distances. Vectors that are NULL, or hold NULL or a number that is not finite,
    give no row; repeated rows are encoded alike. Columns named like the two new ones are replaced.
    """
    parts, entries, width = codebooks.shape
    kept = [f"`{c}`" for c in vectors.columns if c not in (vector_col, "code", "error")]
    rows = _usable(vectors, f"`{vector_col}`").select(*kept, F.col(f"`{vector_col}`").alias("code"), F.lit(0).cast("long").alias("error"))
    schema = rows.withColumn("code", F.lit("")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        for batch in batches:
            if batch.num_rows and entries:
                values = _cut(batch.column(len(kept)), parts, width)
                index, distance = zip(*(book.nearest(values[:, p]) for p, book in enumerate(books)))
                codes = [row.tobytes().hex() for row in np.stack(index, axis=1).astype(np.uint8)]
                yield pa.record_batch([*batch.columns[:-2], pa.array(codes), pa.array(sum(distance))], names=batch.schema.names)

    return rows.mapInArrow(encode, schema)
