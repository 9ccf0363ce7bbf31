"""Finds and removes passages that repeat across documents: substring deduplication.

Two kinds of passages are compared: the paragraphs of a text, which are its lines, and chunks of a
fixed length that start at places which the words around them choose, so a passage is cut alike
wherever it is copied to, also in the middle of a line or across several. Paragraphs collide when
they share all MinHash values of any band, chunks when they are equal. All colliding passages that differ are compared exactly
unless links to others connect them already, linked ones are clustered, and each cluster stays in
its first document only. Chunks then grow word by word for as long as the documents agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kedai.llm.components import checkpointed, release_shuffles, stored, write_compressed
from kedai.llm.jaccard_join import connect_members, profile_documents
from kedai.llm.words import STEP, Words, mix, shingles, split_words
from kedai.session import ensure_checkpoint_dir, new_job_dir

#: Words of a chunk, and of the shortest paragraph that is compared.
CHUNK_WORDS = 20
PARAGRAPH_WORDS = 10
#: Starts among which one is always chosen, so a run of REACH words holds a whole chunk.
STARTS = 32
REACH = STARTS + CHUNK_WORDS - 1
#: Words between the places where texts beyond a chunk are compared first.
LEVEL = 8
#: Paragraphs as similar as 0.8 collide in one of the bands with 99.7 %, those only 0.2 alike with 6 %.
BANDS = 8
VALUES_PER_BAND = 3
SHINGLE_WORDS = 5
ROWS_AT_ONCE = 512
SAMPLED_DOCUMENTS = 2_000
POPULAR_SHARE = 0.01
SALTS = np.uint64(64)


def _running(values: np.ndarray, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over STARTS values from each place on."""
    wide, reach = values, 1
    while reach * 2 <= STARTS:
        wide = pick(wide, np.append(wide[reach:], np.repeat(wide[-1:], reach))[:len(wide)])
        reach *= 2
    rest = STARTS - reach
    return pick(wide, np.append(wide[rest:], np.repeat(wide[-1:], rest))[:len(wide)])


def chunk_starts(words: Words) -> np.ndarray:
    """First words of the chunks: places whose next three words hash lowest among STARTS neighbours."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    place = np.arange(n)
    nexts = [words.hashes[np.minimum(place + k, n - 1)] for k in range(3)]
    value = mix(nexts[0] + mix(nexts[1] + mix(nexts[2] + STEP)))
    value[place + CHUNK_WORDS > ends] = np.iinfo(np.uint64).max
    lowest = _running(value, np.minimum)
    lowest[place + STARTS > ends] = 0
    highest = _running(lowest[::-1], np.maximum)[::-1]
    return np.flatnonzero((value <= highest) & (place + CHUNK_WORDS <= ends))


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of every line that is long enough to be compared."""
    n = len(words.starts)
    line = np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.starts)
    first = np.union1d(np.flatnonzero(np.diff(line)) + 1, words.bounds[words.bounds < n])
    lengths = np.diff(np.append(first, n))
    return first[lengths >= PARAGRAPH_WORDS], lengths[lengths >= PARAGRAPH_WORDS]


def hash_passages(words: Words, starts: np.ndarray, lengths: np.ndarray, bands: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """A hash of all words of each passage, and one of its MinHash values in each band."""
    if not len(starts):
        return np.zeros(0, np.uint64), [np.zeros(0, np.uint64)] * bands
    text = np.searchsorted(words.bounds, starts, "right") - 1
    hashes, bounds = shingles(words, SHINGLE_WORDS)
    counts = lengths - SHINGLE_WORDS + 1
    offsets = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(offsets, counts)
    parts = place + np.repeat(starts - words.bounds[text] + bounds[text], counts)
    whole = mix(np.add.reduceat(mix(hashes[parts] + place.astype(np.uint64) * STEP), offsets))
    values = []
    for band in range(bands):
        value = np.full(len(starts), band, np.uint64)
        for k in range(VALUES_PER_BAND):
            salted = mix(hashes + np.uint64(band * VALUES_PER_BAND + k + 1))
            value = mix(value * STEP + np.minimum.reduceat(salted[parts], offsets))
        values.append(value)
    return whole, values


def _passage_rows(docs: DataFrame, popular: list[int]) -> DataFrame:
    """(value, salt, whole, id, start, end, chunk) for each passage and band; ``whole`` is a hash of all its words.

    Paragraphs never share a value with chunks, of which they would meet their own. ``salt`` spreads
    the rows of popular values; it is 0 for all others.
    """
    known = np.array(sorted(popular), np.int64)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                words = split_words(rows.column(1))
                lines, lengths = paragraphs(words)
                starts = chunk_starts(words)
                chunk = np.repeat([False, True], [len(lines), len(starts)])
                line_hashes, values = hash_passages(words, lines, lengths, BANDS)
                chunk_hashes, _ = hash_passages(words, starts, np.full(len(starts), CHUNK_WORDS))
                whole = np.concatenate([line_hashes, chunk_hashes])
                values = np.concatenate([*values, mix(chunk_hashes)]).view(np.int64)
                of = np.concatenate([np.tile(np.arange(len(lines)), BANDS), np.arange(len(lines), len(whole))])
                lengths = np.concatenate([lengths, np.full(len(starts), CHUNK_WORDS)])
                starts = np.concatenate([lines, starts])
                text = np.searchsorted(words.bounds, starts, "right") - 1
                salt = np.where(np.isin(values, known), mix(whole + starts.astype(np.uint64))[of] % SALTS + 1, 0)
                start = (starts - words.bounds[text])[of]
                yield pa.record_batch(
                    [pa.array(values), pa.array(salt.astype(np.int32)), pa.array(whole[of].view(np.int64)),
                     rows.column(0).take(pa.array(text[of])), pa.array(start.astype(np.int32)),
                     pa.array((start + lengths[of]).astype(np.int32)), pa.array(chunk[of])],
                    names=["value", "salt", "whole", "id", "start", "end", "chunk"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(emit, f"value long, salt int, whole long, id {kind}, start int, end int, chunk boolean")


def _popular_values(docs: DataFrame) -> list[int]:
    """Values that many of a bounded sample of documents have; their rows are spread over more tasks."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = _passage_rows(sample, []).groupBy("value").count()
    return [r.value for r in counts.where(F.col("count") > POPULAR_SHARE * SAMPLED_DOCUMENTS).select("value").collect()]


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, text) of wanted passages; here ``id`` is the passage's ``whole``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                words = split_words(rows.column(0))
                parts = rows.column(1)
                text = np.repeat(np.arange(rows.num_rows), parts.value_lengths().to_numpy())
                wanted, start, end = (parts.flatten().field(k).to_numpy() for k in range(3))
                start, end = start + words.bounds[text], end + words.bounds[text]
                inside = end <= words.bounds[text + 1]
                wanted, start, end = wanted[inside], start[inside], end[inside]
                same = hash_passages(words, start, end - start)[0].view(np.int64) == wanted
                found = [words.text(x, y - 1) for x, y in zip(start[same], end[same])]
                yield pa.record_batch([pa.array(wanted[same]), pa.array(found, pa.string())], names=["id", "text"])

    per_doc = wanted.groupBy("id").agg(F.collect_list(F.struct("whole", "start", "end")).alias("parts"))
    return docs.join(per_doc, "id").select("text", "parts").mapInArrow(cut, "id long, text string")


def _similar_passages(docs: DataFrame, colliding: DataFrame, similarity: float) -> DataFrame:
    """``whole`` and ``component`` of all passages that are linked with a different one."""
    spark = docs.sparkSession
    mixed = colliding.groupBy("value").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high")
    members = (colliding.join(mixed, "value")
               .select(F.col("value").alias("entry"), "salt", F.col("whole").alias("id"), "first").distinct())
    with stored(members) as members:
        places = (colliding.join(members.select(F.col("id").alias("whole")).distinct(), "whole")
                  .groupBy("whole").agg(F.min(F.struct("id", "start", "end")).alias("at")))
        with stored(_texts_of(docs, places.select("whole", "at.*")).dropDuplicates(["id"])) as texts:
            profiles = checkpointed(profile_documents(texts))
            sizes = profiles.select("id", "size")
            with stored(members.join(sizes, "id").join(sizes.toDF("first", "first_size"), "first")) as sized:
                release_shuffles(spark)
                return connect_members(sized, texts, profiles, similarity).withColumnRenamed("node", "whole")


def _open_sides(found: DataFrame) -> DataFrame:
    """(id, cluster, edge, step) for each side of a chunk where its cluster may go on in some document.

    ``edge`` is the first word beyond the chunk and ``step`` the direction from there. A side is open
    unless another passage of the document, removed if the chunk is, covers that word.
    """
    # Backwards, for Spark goes through all the rows of a frame that ends with the last one again for each row.
    after = Window.partitionBy("id").orderBy(F.desc("end")).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    gone = F.col("id") != F.col("keeper")
    next_start = F.when(gone, F.min(F.when(gone, F.col("start"))).over(after)).otherwise(F.min("start").over(after))
    last_end = F.when(gone, F.max(F.when(gone, F.col("end"))).over(before)).otherwise(F.max("end").over(before))
    sides = checkpointed(found.select("id", "cluster", "start", "end", "chunk", next_start.alias("next"), last_end.alias("last")).where("chunk").select(
        "id", "cluster", F.explode(F.array(
            F.struct(F.col("end").alias("edge"), F.lit(1).alias("step"), F.expr("next is null or next > end").alias("open")),
            F.struct((F.col("start") - 1).alias("edge"), F.lit(-1).alias("step"), F.expr("last is null or last < start").alias("open"))
        )).alias("side")).select("id", "cluster", "side.*"))
    return sides.drop("open").join(sides.where("open").select("cluster", "step").distinct(), ["cluster", "step"], "left_semi")


def _words_beyond(docs: DataFrame, sides: DataFrame, step_length: int) -> DataFrame:
    """(run, id, side, length) for the words beyond each side; ``run`` is a hash of the cluster and these ``length`` words.

    Of the lengths over the side's ``low``, up to its ``high``, come the multiples of ``step_length``
    and the last one that the text has. ``side`` is twice its first word, plus one if it goes on to the right.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                words = split_words(rows.column(1))
                parts = rows.column(2)
                text = np.repeat(np.arange(rows.num_rows), parts.value_lengths().to_numpy())
                cluster, edge, step, low, high = (parts.flatten().field(k).to_numpy() for k in range(5))
                run = mix(cluster.view(np.uint64) + step.astype(np.uint64))
                at = edge + words.bounds[text]
                side = (2 * edge.astype(np.int64) + (step > 0))
                left = np.where(step > 0, words.bounds[text + 1] - at, at - words.bounds[text] + 1)
                high = np.minimum(high, left)
                for length in range(1, REACH + 1):
                    on = high >= length
                    text, at, step, run, side, low, high = (x[on] for x in (text, at, step, run, side, low, high))
                    run = mix(run * STEP + words.hashes[at])
                    at = at + step
                    told = low < length if length % step_length == 0 else (low < length) & (high == length)
                    if told.any():
                        yield pa.record_batch([pa.array(run[told].view(np.int64)), rows.column(0).take(pa.array(text[told])), pa.array(side[told]),
                                               pa.array(np.full(told.sum(), length, np.int32))], names=["run", "id", "side", "length"])

    per_doc = sides.groupBy("id").agg(F.collect_list(F.struct("cluster", "edge", "step", "low", "high")).alias("sides"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(per_doc, "id").select("id", "text", "sides").mapInArrow(emit, f"run long, id {kind}, side long, length int")


def _shared_lengths(beyond: DataFrame) -> DataFrame:
    """(id, side, shared, later): the most words that another document has too, and that an earlier one has."""
    runs = beyond.groupBy("run").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper != last")
    return beyond.join(runs, "run").groupBy("id", "side").agg(
        F.max("length").alias("shared"), F.max(F.when(F.col("id") != F.col("keeper"), F.col("length"))).alias("later"))


def _grown_spans(docs: DataFrame, sides: DataFrame, folder: str) -> DataFrame:
    """(id, span, gone) per side: the words that another document has too, and those that an earlier one has.

    A document that shares some words beyond a side shares all up to them, so the longest run tells
    both. Runs are compared every LEVEL words first. Word by word, a document is then compared only
    from where no earlier one agrees to where no other does: up to there, the earlier one speaks for both.
    """
    whole = sides.select("*", F.lit(0).alias("low"), F.lit(REACH).alias("high"))
    with stored(_words_beyond(docs, whole, LEVEL)) as levels:
        coarse = checkpointed(_shared_lengths(levels))
    release_shuffles(docs.sparkSession)
    side = (2 * F.col("edge") + (F.col("step") > 0).cast("int")).cast("long")
    open_ends = sides.withColumn("side", side).join(coarse, ["id", "side"], "left").select(
        "id", "cluster", "edge", "step", F.coalesce("later", F.lit(0)).alias("low"),
        F.least(F.coalesce("shared", F.lit(0)) + LEVEL, F.lit(REACH)).alias("high")).where("low < high")
    fine = _shared_lengths(_stored(_words_beyond(docs, open_ends, 1), f"{folder}/words"))
    grown = coarse.union(fine).groupBy("id", "side").agg(F.max("shared").alias("shared"), F.max("later").alias("later"))
    first, right = F.shiftright("side", 1), F.col("side") % 2 != 0

    def span(length: str) -> Column:
        start = F.when(right, first).otherwise(first - F.col(length) + 1)
        return F.when(F.col(length).isNotNull(), F.struct(start.cast("int").alias("start"), (start + F.col(length)).cast("int").alias("end")))

    return grown.select("id", span("shared").alias("span"), span("later").alias("gone"))


def merge_spans(spans: pa.Array) -> pa.Array:
    """The spans of each list in order, those that overlap or touch as one."""
    owner = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    start, end = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in range(2))
    # Lists are laid out one after the other, too far apart to touch.
    apart = owner * (end.max(initial=0) + 1)
    order = np.argsort(apart + start, kind="stable")
    start, reached = (apart + start)[order], np.maximum.accumulate((apart + end)[order])
    first = np.ones(len(order), bool)
    first[1:] = start[1:] > reached[:-1]
    last = np.append(first[1:], True)[:len(order)]
    apart, owner = apart[order][first], owner[order][first]
    merged = pa.StructArray.from_arrays([pa.array((x - apart).astype(np.int32)) for x in (start[first], reached[last])], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(spans) + 1)).astype(np.int32)), merged)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, read from compressed files; a checkpoint of these many would take several times the disk."""
    write_compressed(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document that has a repeated passage: id, ``repeated`` and ``removed``.

    Both list spans of words, from ``start`` (0-based) to before ``end``, that are also found in
    another document. ``removed`` leaves out what stays: the copy in the document with the smallest
    id. Found are lines of 10 words or more that are equal or nearly so, and every passage of 51
    words or more that repeats exactly, wherever it starts, from its first word to its last; shorter
    ones inside lines are found if they hold a chunk. NULL, empty and shorter texts, rows without id
    and repeats within one document give no row. Rows that repeat an id need not have the same text;
    their passages are one document's.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    group = Window.partitionBy("value", "salt")
    rows = _passage_rows(docs, _popular_values(docs)).select(
        "*", *(F.min(c).over(group).alias(name) for c, name in (("whole", "first"), ("id", "low"))), F.max("id").over(group).alias("high"))
    folder = new_job_dir(spark, "passages")
    colliding = _stored(rows.where("salt > 0 or low != high").drop("low", "high"), f"{folder}/colliding")
    release_shuffles(spark)
    parts = _similar_passages(docs, colliding, similarity)

    placed = (colliding.select("whole", "id", "start", "end", "chunk").distinct().join(parts, "whole", "left")
              .select("id", "start", "end", "chunk", F.coalesce("component", "whole").alias("cluster")))
    clusters = placed.groupBy("cluster").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
    found = checkpointed(placed.join(clusters.where("keeper != last"), "cluster").drop("last"))
    release_shuffles(spark)
    grown = _grown_spans(docs, _open_sides(found), folder)
    release_shuffles(spark)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), merge_spans(batch.column(1)), merge_spans(batch.column(2))],
                                  names=[id_col, "repeated", "removed"])

    span, kind = F.struct("start", "end"), docs.schema["id"].dataType.simpleString()
    matched = found.select("id", span.alias("span"), F.when(F.col("id") != F.col("keeper"), span).alias("gone"))
    return matched.union(grown).groupBy("id").agg(
        F.collect_set("span").alias("repeated"), F.collect_set("gone").alias("removed")
    ).mapInArrow(merge, f"`{id_col}` {kind}, " + ", ".join(f"{c} array<struct<start: int, end: int>>" for c in ("repeated", "removed")))


def cut_passages(texts: pa.Array, removed: list[list[int]]) -> pa.Array:
    """The texts without their removed words; text around a gap keeps its own white space.

    ``removed`` has the start and end of each span in turn, in order.
    """
    words, results = split_words(texts), []
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) if t else 0 for t in texts.to_pylist()])])
    for i, spans in enumerate(removed):
        if texts[i].as_py() is None:
            results.append(None)
            continue
        low, high, at, pieces = words.bounds[i], words.bounds[i + 1], offsets[i], []
        for start, end in zip(spans[::2], spans[1::2]):
            if low + start < high:
                pieces.append(words.data[at:words.starts[low + start]])
                at = words.ends[min(low + end, high) - 1]
        pieces.append(words.data[at:offsets[i + 1]])
        results.append(b"".join(p.tobytes() for p in pieces).decode("utf-8", errors="replace"))
    return pa.array(results, pa.string())


def remove_repeats(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its rows and columns, and texts without the passages found removable."""
    flat = F.flatten(F.transform("removed", lambda span: F.array(span["start"], span["end"])))
    found = repeated_paragraphs(docs, similarity, id_col, text_col).select(F.col(id_col).alias("id"), flat.alias("removed"))

    @F.pandas_udf("string")
    def cut(texts, removed):
        return cut_passages(pa.array(texts, pa.string()), list(removed)).to_pandas()

    row = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"))
    joined = row.join(found.where(F.size("removed") > 0), F.col("row")[id_col] == F.col("id"), "left")
    text = F.col("row")[text_col]
    text = F.when(F.col("removed").isNull(), text).otherwise(cut(text, F.coalesce("removed", F.array().cast("array<int>"))))
    return joined.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
