"""Removes every stretch of text that an earlier document has too, by sorting suffixes.

A suffix is text from some byte to the end of its document. Not all are needed: of the neighbouring
places in each window of LENGTH bytes, the one whose next LEAD bytes hash lowest is a start, so equal
windows have the same start, wherever they are copied to. Suffixes are range-partitioned by their
leading bytes; splitters come from a sample, and leading bytes that are too common for one range are
spread over several.

Most starts need no more than that: if all text of the windows around a start also surrounds it in
an earlier document, it goes; if no other document has the leading bytes, it stays. What is left are
starts near the ends of repeated stretches. Their windows are sorted range by range, by a multikey
quicksort that takes eight bytes at a time, and equal neighbours compared. Where leading bytes are
spread over several ranges, each one's first windows are compared with those of the others.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.components import checkpointed, release_shuffles, stored
from kedai.llm.words import STEP, mix
from kedai.session import ensure_checkpoint_dir

#: Bytes that must be equal for a stretch to count as repeated.
LENGTH = 50
LEAD = 16
#: Places in a window where leading bytes can start.
PLACES = LENGTH - LEAD + 1
ROWS_AT_ONCE = 256
WINDOWS_AT_ONCE = 200_000
#: Ranges for each shuffle partition, and sampled documents for each range.
RANGES_PER_TASK = 4
SAMPLED_DOCUMENTS = 10


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, or binary values, in a row, and the bounds of each one's share."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
    return np.ndarray(len(data) + LENGTH, ">u8", padded, 0, (1,)).astype(np.uint64)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, x))]) for x in (STEP, inverse))


def find_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all texts: the first window that each belongs to, their number, and two hashes.

    ``lead`` is a hash of the leading bytes, ``body`` one of all text in the windows. Windows next to
    each other mostly have the same start; together they hold every byte of a text of LENGTH or more.
    """
    sizes = np.diff(bounds)
    windows = np.maximum(sizes - LENGTH + 1, 0)
    if not windows.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    eight = _eight_bytes(data)
    lead = mix(eight[:len(data)] + mix(eight[8:len(data) + 8]))
    lowest = (lead & ~np.uint64(0xFFFFFFFF)) | np.arange(len(data), dtype=np.uint64)
    reach = 1
    while reach < PLACES:
        step = min(reach, PLACES - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    at = np.repeat(bounds[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    start = (lowest[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(start, prepend=-1) | (np.diff(at, prepend=-1) != 1))
    first, count = at[new], np.diff(np.append(new, len(at)))
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data + STEP) * power[:len(data)])])
    body = mix((sums[first + count + LENGTH - 1] - sums[first]) * inverse[first] + count.astype(np.uint64))
    return first, count, lead[start[new]], body


def _ranges_of(leads: np.ndarray, salt: np.ndarray, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of each lead, and whether the lead is spread over several; ``salt`` chooses among them.

    A lead stays in one range unless that alone would be more than the share of a task.
    """
    low, high = (np.searchsorted(splitters, leads, side) for side in ("left", "right"))
    spread = high - low > RANGES_PER_TASK
    return np.where(spread, low + salt % np.maximum(high - low + 1, 1), low).astype(np.int32), spread


def _splitters(leads: DataFrame, ranges: int) -> np.ndarray:
    """Ends of ``ranges`` ranges with about as many rows each; a very common lead ends several."""
    found = leads.agg(F.percentile_approx("lead", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    return np.array(found or [], np.int64)


def _starts(docs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """(range, spread, lead, body, id, first, count) for each start of each document."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(row, ROWS_AT_ONCE)
                data, bounds = _bytes_of(rows.column(1))
                first, count, lead, body = find_starts(data, bounds)
                text = np.searchsorted(bounds, first, "right") - 1
                ids = rows.column(0).to_numpy()[text]
                lead = (lead >> np.uint64(12)).astype(np.int64)
                chosen, spread = _ranges_of(lead, (mix(ids.astype(np.uint64)) >> np.uint64(1)).astype(np.int64), splitters)
                yield pa.record_batch([pa.array(x) for x in (
                    chosen, spread, lead, body.view(np.int64), ids, (first - bounds[text]).astype(np.int32), count.astype(np.int32))],
                    names=["range", "spread", "lead", "body", "id", "first", "count"])

    return docs.mapInArrow(emit, "range int, spread boolean, lead long, body long, id long, first int, count int")


def _texts_around(docs: DataFrame, starts: DataFrame, splitters: np.ndarray) -> DataFrame:
    """(range, spread, lead, id, first, text): all text in the windows of the given starts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(row, ROWS_AT_ONCE)
                data, bounds = _bytes_of(rows.column(1))
                text = np.repeat(np.arange(rows.num_rows), rows.column(2).value_lengths().to_numpy())
                lead, first, count = (rows.column(2).flatten().field(k).to_numpy() for k in range(3))
                sizes = count + LENGTH - 1
                ends = np.cumsum(sizes, dtype=np.int64)
                taken = data[np.repeat(first + bounds[text] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
                around = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(taken)])
                ids = rows.column(0).to_numpy()[text]
                chosen, spread = _ranges_of(lead, (mix(ids.astype(np.uint64)) >> np.uint64(1)).astype(np.int64), splitters)
                yield pa.record_batch([pa.array(chosen), pa.array(spread), pa.array(lead), pa.array(ids), pa.array(first), around.cast(pa.binary())],
                                      names=["range", "spread", "lead", "id", "first", "text"])

    per_doc = starts.groupBy("id").agg(F.collect_set(F.struct("lead", "first", "count")).alias("starts"))
    return docs.join(per_doc, "id").select("id", "text", "starts").mapInArrow(
        emit, "range int, spread boolean, lead long, id long, first int, text binary")


def sort_strings(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of strings whose next eight bytes are in each column.

    Gives their order and, for each place in it, whether the string differs from the one before. Each
    column only sorts strings that are equal in all columns before.
    """
    order = np.argsort(columns[0])
    differs = np.ones(len(order), bool)
    differs[1:] = np.diff(columns[0][order]) != 0
    for column in columns[1:]:
        tied = np.flatnonzero(~differs | ~np.append(differs[1:], True))
        some, group = order[tied], np.cumsum(differs)[tied]
        some = some[np.lexsort((column[some], group))]
        order[tied] = some
        differs[tied[1:]] |= np.diff(column[some]) != 0
    return order, differs


def _compare_windows(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """(id, first, last, window) of the windows that a smaller id has too, as one stretch for each start.

    For starts whose leads are spread over several ranges, it also gives each other window with its bytes.
    """
    spread, ids, first = (rows.column(k).to_numpy() for k in ("spread", "id", "first"))
    data, bounds = _bytes_of(rows.column("text").combine_chunks())
    count = np.diff(bounds) - LENGTH + 1
    offsets = np.cumsum(count) - count
    start = np.repeat(np.arange(len(ids)), count)
    place = np.arange(len(start)) - offsets[start]
    at, eight = bounds[start] + place, _eight_bytes(data)
    order, differs = sort_strings([eight[at + k] for k in (0, 8, 16, 24, 32, 40, LENGTH - 8)])
    smallest = np.minimum.reduceat(ids[start[order]], np.flatnonzero(differs))
    repeated = np.zeros(len(start), bool)
    repeated[order] = ids[start[order]] > smallest[np.cumsum(differs) - 1]
    low = np.minimum.reduceat(np.where(repeated, place, LENGTH), offsets)
    high = np.maximum.reduceat(np.where(repeated, place, -1), offsets)
    found, rest = np.flatnonzero(high >= 0), np.flatnonzero(spread[start] & ~repeated)
    windows = [None] * len(found) + [data[i:i + LENGTH].tobytes() for i in at[rest]]
    return pa.record_batch(
        [pa.array(np.concatenate([ids[found], ids[start[rest]]])),
         pa.array(np.concatenate([first[found] + low[found], first[start[rest]] + place[rest]]).astype(np.int32)),
         pa.array(np.concatenate([first[found] + high[found], first[start[rest]] + place[rest]]).astype(np.int32)), pa.array(windows, pa.binary())],
        names=["id", "first", "last", "window"])


def _compare_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares rows that are sorted by range and lead, some whole leads at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) * PLACES // 2 < WINDOWS_AT_ONCE:
            continue
        rows = pa.Table.from_batches(waiting)
        lead = rows.column("lead").to_numpy()
        whole = int(np.flatnonzero(lead != lead[-1])[-1]) + 1 if (lead != lead[-1]).any() else 0
        if whole:
            yield _compare_windows(rows.slice(0, whole))
        waiting = rows.slice(whole).to_batches()
    if sum(b.num_rows for b in waiting):
        yield _compare_windows(pa.Table.from_batches(waiting))


def _repeated_stretches(docs: DataFrame) -> DataFrame:
    """(id, first, last): windows from ``first`` to ``last`` that documents with smaller ids have too."""
    spark = docs.sparkSession
    ranges = RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_DOCUMENTS * ranges / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    starts = _starts(docs, _splitters(_starts(sample, np.zeros(0, np.int64)), ranges)).repartition("range")
    same, near = Window.partitionBy("range", "lead", "body"), Window.partitionBy("range", "lead")
    mixed = F.col("spread") | ((F.min("body").over(near) != F.max("body").over(near)) & (F.min("id").over(near) != F.max("id").over(near)))
    judged = starts.select("lead", "id", "first", "count", (F.col("id") > F.min("id").over(same)).alias("repeated"), mixed.alias("mixed"))
    with stored(judged.where("repeated or mixed").drop("mixed")) as found:
        release_shuffles(spark)
        open_starts = found.where("not repeated")
        around = _texts_around(docs, open_starts, _splitters(open_starts, ranges)).repartition("range").sortWithinPartitions("range", "lead")
        with stored(around.mapInArrow(_compare_ranges, "id long, first int, last int, window binary")) as compared:
            release_shuffles(spark)
            # A document can repeat a window very often; its places travel together.
            places = F.collect_set(F.struct("first", "last")).alias("places")
            rest = compared.where("window is not null").groupBy("window", "id").agg(places)
            smallest = rest.groupBy("window").agg(F.min("id").alias("smallest"))
            return checkpointed(
                found.where("repeated").select("id", "first", (F.col("first") + F.col("count") - 1).alias("last"))
                .union(compared.where("window is null").drop("window"))
                .union(rest.join(smallest, "window").where("id > smallest").select("id", F.inline("places")))
                .groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("stretches")))


def _cut(text: bytes, stretches: list[dict]) -> tuple[bytes, int]:
    """The text without the bytes of all windows in the stretches, and the number of runs that went."""
    kept, end, runs = [], 0, 0
    for first, last in sorted((s["first"], s["last"] + LENGTH) for s in stretches):
        if first > end or not runs:
            kept.append(text[end:first])
            runs += 1
        end = max(end, last)
    return b"".join(kept) + text[end:], runs


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256``.

    Removed is each byte of every LENGTH-byte string of the text's UTF-8 that a document with a smaller
    id has as well; ``n_spans`` counts the runs of removed bytes, ``kept`` has the rest, which can hold
    parts of characters. NULL texts are empty; shorter texts stay whole, as do those of rows without
    id. Ids are whole numbers. Rows that repeat an id must have the same text: they never lose text
    to each other, only to other documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    stretches = _repeated_stretches(docs.where("id is not null"))
    release_shuffles(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column(1).to_pylist()]
            kept, runs = zip(*map(_cut, texts, (s or [] for s in batch.column(2).to_pylist()))) if texts else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return docs.join(stretches, "id", "left").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").withColumnRenamed("id", id_col)
