"""Exact Jaccard join of documents on their word shingles, by partitioning the universe of shingles.

Documents with equal sets of shingles are one node. Shingles are hashed into segments, a few more
than similar sets of a size band can differ by, so a segment holds several shingles and unlike
documents hardly ever agree in one. Each set is indexed under just enough of its segment subsets
that a similar one must share one of them, and the cheapest are taken: what a subset costs is how
often it occurs, from a table of counts over all documents. Sets so small that they differ by one
shingle at most are indexed whole, together with all subsets that lack one shingle.

Nodes that share an index entry are compared: first with the entry's smallest id, then,
while that leaves many of an entry's documents unconnected, with the one that was found similar
most often, and at last all that are still unconnected with each other. Entries that the same
documents share are compared once, and so are two documents that share several. A comparison starts with how many shingles fall into each range
of hash values, at first with a short code of these counts; only pairs that they allow to be similar
have their texts brought together for the exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kedai.llm.components import checkpointed, connected_components, release_shuffles, stored
from kedai.llm.words import STEP, mix, shingles, split_words
from kedai.operators.joins import bounded_broadcast
from kedai.session import ensure_checkpoint_dir

ROWS_AT_ONCE = 512
#: Segments for each shingle of the largest set of a band, and more for small ones: enough that hardly
#: any set has fewer filled segments than it is indexed under.
SEGMENT_SHARE, MORE_SEGMENTS = 0.27, 8
#: Counters of index entries. Those well above the average one are popular, and spread over SALTS groups.
COUNTERS = 1 << 16
SALTS = np.uint64(64)
#: Most pairs for each row that are compared by their codes at once, without looking for more links by single comparisons first.
PAIRS_PER_ROW = 256
#: Entries of a document that are looked up, before another one, to tell whether a pair was met already.
ENTRIES_BEFORE = 16
#: Ranges of hash values in which the shingles of a document are counted, up to 255 in each.
RANGES = 256
#: Bits for each range in the code of a profile, and numbers of 64 bits that hold them all.
CODE_BITS = 4
CODES = RANGES * CODE_BITS // 64
#: Most profiles that are sent to every task, about 50 MB; more of them are brought to their pairs by a shuffle.
SENT_PROFILES = 200_000


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and the bounds of each text's share."""
    hashes, bounds = shingles(split_words(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[first], np.searchsorted(text[first], np.arange(len(texts) + 1))


class SegmentIndex:
    """Index entries of shingle sets for a least ``similarity``."""

    def __init__(self, similarity: float, counts: np.ndarray):
        self.similarity = similarity
        self.counts = counts
        self.limit = 1000 + 4 * counts.mean()

    def differing(self, size, other):
        """Most shingles in which similar sets of these sizes can differ."""
        return np.floor((size + other) * (1 - self.similarity) / (1 + self.similarity) + 1e-9).astype(np.int64)

    def entries(self, hashes: np.ndarray, bounds: np.ndarray, every: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Entries of all sets and the set each belongs to; ``every`` gives all subsets, for counting.

        A set is indexed in its own size band, and in the next if a similar set may lie there.
        """
        sizes = np.diff(bounds)
        bands = np.where(sizes > 0, np.log2(np.maximum(sizes, 1)).astype(np.int64), -2)
        entries, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for band in np.unique([bands, bands + 1]).tolist():
            sets = np.flatnonzero((bands == band) | (bands == band - 1) & (sizes >= self.similarity * 2.0**band))
            if band >= 0 and len(sets):
                made, owner = self._band_entries(hashes, bounds[sets], sizes[sets], band, every)
                entries.append(made)
                owners.append(sets[owner])
        return np.concatenate(entries), np.concatenate(owners)

    def _band_entries(self, hashes, starts, sizes, band, every):
        largest = 2 ** (band + 1) - 1
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        members = hashes[np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, sizes)]
        values = mix(members + np.uint64(band))
        most = int(self.differing(largest, largest))
        if most <= 1:
            whole = np.add.reduceat(values, offsets[:-1])
            if not most:
                return mix(whole), np.arange(len(sizes))
            return mix(np.concatenate([whole, whole[owner] - values])), np.concatenate([np.arange(len(sizes)), owner])
        segments = int(SEGMENT_SHARE * largest) + MORE_SEGMENTS
        segment = ((members >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.ones(len(members), bool)
        first[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(first)
        entries = mix(np.add.reduceat(values, first) ^ self._segment_key(band, segment[first]))
        owner = owner[first]
        if every:
            return entries, owner
        order = np.lexsort((entries, self.cost(entries), owner))
        needed = self.differing(sizes, np.minimum(largest, sizes / self.similarity)) + 1
        filled = np.bincount(owner, minlength=len(sizes))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
        taken = order[rank < needed[owner]]
        entries, owners = [entries[taken]], [owner[taken]]
        for i in np.flatnonzero(filled < needed).tolist():
            empty = np.setdiff1d(np.arange(segments), segment[first][owner == i])[:needed[i] - filled[i]]
            entries.append(mix(self._segment_key(band, empty.astype(np.uint64))))
            owners.append(np.full(len(empty), i))
        return np.concatenate(entries), np.concatenate(owners)

    @staticmethod
    def _segment_key(band: int, segment: np.ndarray) -> np.ndarray:
        return mix((segment + np.uint64(1)) * STEP + np.uint64(band))

    def cost(self, entries: np.ndarray) -> np.ndarray:
        """About how many sets have each entry, in the same way for everyone who asks."""
        return self.counts[(entries % np.uint64(COUNTERS)).astype(np.int64)]


def _index(docs: DataFrame, similarity: float, counts: np.ndarray) -> DataFrame:
    """(entry, salt, size, id) for each index entry of each document; ``id`` is a hash of its set.

    ``salt`` spreads the rows of popular entries; it is 0 for all others. Of equal sets, a task gives one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SegmentIndex(similarity, counts))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                hashes, bounds = distinct_shingles(batch.column(0).slice(start, ROWS_AT_ONCE))
                sets, sizes = set_hashes(hashes, bounds), np.diff(bounds)
                new = np.zeros(len(sets), bool)
                new[np.unique(sets, return_index=True)[1]] = True
                new &= [s not in seen for s in sets.tolist()]
                seen.update(sets[new].tolist())
                hashes, sets, bounds = hashes[np.repeat(new, sizes)], sets[new], np.concatenate([[0], np.cumsum(sizes[new])])
                entries, owners = shared.value.entries(hashes, bounds)
                popular = shared.value.cost(entries) > shared.value.limit
                salt = np.where(popular, mix(sets[owners]) % SALTS + np.uint64(1), np.uint64(0))
                yield pa.record_batch(
                    [pa.array(entries.view(np.int64)), pa.array(salt.astype(np.int32)),
                     pa.array(np.diff(bounds)[owners].astype(np.int32)), pa.array(sets[owners].view(np.int64))],
                    names=["entry", "salt", "size", "id"])

    return docs.select("text").mapInArrow(emit, "entry long, salt int, size int, id long")


def set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set, whose members are sorted."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + STEP))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def count_entries(docs: DataFrame, similarity: float) -> np.ndarray:
    """How often the segment subsets of all documents fall on each of COUNTERS counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts = SegmentIndex(similarity, np.zeros(COUNTERS, np.int64)), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                entries, _ = index.entries(*distinct_shingles(batch.column(0).slice(start, ROWS_AT_ONCE)), every=True)
                counts += np.bincount((entries % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    found = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def profile_documents(docs: DataFrame) -> DataFrame:
    """(id, size, whole, profile) for each row.

    That is its number of distinct shingles, a hash of all of them, and how many fall into each range of hash values.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                hashes, bounds = distinct_shingles(rows.column(1))
                text = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
                place = text * RANGES + (hashes % np.uint64(RANGES)).astype(np.int64)
                counts = np.bincount(place, minlength=rows.num_rows * RANGES).clip(max=255).astype(np.uint8)
                yield pa.record_batch(
                    [rows.column(0), pa.array(np.diff(bounds).astype(np.int32)), pa.array(set_hashes(hashes, bounds).view(np.int64)),
                     pa.array([c.tobytes() for c in counts.reshape(-1, RANGES)], pa.binary())], names=["id", "size", "whole", "profile"])

    return docs.select("id", "text").mapInArrow(
        count, f"id {docs.schema['id'].dataType.simpleString()}, size int, whole long, profile binary")


def profile_codes(profiles: DataFrame) -> DataFrame:
    """(id, code_0, code_1, ...): each range's count modulo eight, so coded that neighbours differ in one bit.

    Two codes never differ in more bits than their sets do in shingles.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, RANGES)
            bits = np.concatenate([((counts + np.uint8(k)) // CODE_BITS) & 1 for k in range(CODE_BITS)], axis=1)
            codes = np.packbits(bits, axis=1).view(np.int64)
            yield pa.record_batch([batch.column(0), *(pa.array(codes[:, k]) for k in range(CODES))],
                                  names=["id", *(f"code_{k}" for k in range(CODES))])

    return profiles.select("id", "profile").mapInArrow(encode, "id long, " + ", ".join(f"code_{k} long" for k in range(CODES)))


def possible_links(pairs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) without those whose profiles differ by more shingles than similar sets can."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int16)
                           for k in ("left", "right"))
            apart = np.abs(left - right).sum(axis=1)
            allowed = batch.column("sizes").to_numpy() * (1 - similarity) / (1 + similarity) + 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(apart <= allowed))

    first = profiles.select(F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("profile").alias("left"))
    second = profiles.select(F.col("id").alias("b"), F.col("size").alias("b_size"), F.col("profile").alias("right"))
    first, second = (bounded_broadcast(side, SENT_PROFILES) for side in (first, second))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right", (F.col("a_size") + F.col("b_size")).alias("sizes"))
    return both.mapInArrow(compare, pairs.select("a", "b").schema).distinct()


def verified_links(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are as similar as wanted."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                (left, left_bounds), (right, right_bounds) = (distinct_shingles(rows.column(k)) for k in (2, 3))
                keep = []
                for i in range(rows.num_rows):
                    x, y = left[left_bounds[i]:left_bounds[i + 1]], right[right_bounds[i]:right_bounds[i + 1]]
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(shared >= similarity * (len(x) + len(y) - shared) - 1e-9)
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("left")), "a").join(
        docs.select(F.col("id").alias("b"), F.col("text").alias("right")), "b").select("a", "b", "left", "right")
    return texts.mapInArrow(compare, pairs.select("a", "b").schema)


def _pairs_with_first(members: DataFrame) -> DataFrame:
    """Each member of an entry with the entry's smallest id; popular entries are split, then joined up."""
    order = Window.partitionBy("entry").orderBy("id")
    tops = members.where("salt > 0").select("entry", F.col("first").alias("id"), F.col("first_size").alias("size")).distinct()
    joined = tops.select("id", "size", F.first("id").over(order).alias("first"), F.first("size").over(order).alias("first_size"))
    return members.select("id", "size", "first", "first_size").union(joined)


def link_documents(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``node`` and ``component`` for every document that links with another one.

    Documents link when their sets of five-word shingles have a Jaccard similarity of at least
    ``similarity``; A-Z is lower-cased, and a text of fewer words is one shingle. Texts that are
    NULL or have no words link with nothing, nor do rows without id. Rows that repeat an id all get
    the smallest component of any of them.
    """
    docs, profiles = _profiled(docs, id_col, text_col)
    return _linked(docs, profiles, similarity)


def _profiled(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return docs, checkpointed(profile_documents(docs))


def _linked(docs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.where("id is not null and text is not null")
    profiles = profiles.where("id is not null and size > 0")
    sets = checkpointed(profiles.groupBy("whole").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.max("size").alias("size"), F.max("profile").alias("profile")))
    index = _index(docs, similarity, count_entries(docs, similarity))
    order = Window.partitionBy("entry", "salt").orderBy("id")
    shared = index.select("entry", "salt", "id", "size", F.first("id").over(order).alias("first"),
                          F.first("size").over(order).alias("first_size"), F.lead("id").over(order).alias("next"))
    # Copies come next to each other, so the last of them tells whether another set has the entry.
    with stored(shared.where("salt > 0 or id != first or next != id").drop("next").distinct()) as members:
        release_shuffles(spark)
        known = sets.withColumnRenamed("whole", "id").join(members.select("id").distinct(), "id")
        texts = docs.join(known.select(F.col("id").alias("whole"), F.col("first").alias("id")), "id").select(F.col("whole").alias("id"), "text")
        with stored(texts.dropDuplicates(["id"])) as texts:
            release_shuffles(spark)
            parts = connect_members(members, texts, checkpointed(known.select("id", "size", "profile")), similarity)
    return _documents_of(profiles, sets, parts)


def _documents_of(profiles: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of documents, from the components of their sets."""
    linked = sets.join(parts.withColumnRenamed("node", "whole"), "whole", "left").where("n > 1 or component is not null")
    linked = linked.select("whole", "first", F.coalesce("component", "whole").alias("component"))
    lowest = linked.groupBy("component").agg(F.min("first").alias("low"))
    known = linked.join(bounded_broadcast(lowest), "component").select("whole", "low")
    return profiles.select("id", "whole").join(bounded_broadcast(known), "whole").groupBy(F.col("id").alias("node")).agg(
        F.min("low").alias("component"))


def connect_members(members: DataFrame, docs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """Components of all links between documents that share an index entry."""
    spark = docs.sparkSession

    def similar_size(x, y):
        return F.least(x, y) >= similarity * F.greatest(x, y)

    def similar_code(x, y):
        apart = sum((F.bit_count(F.col(f"{x}.code_{k}").bitwiseXOR(F.col(f"{y}.code_{k}"))) for k in range(CODES)), F.lit(0))
        return apart <= (F.col(f"{x}.size") + F.col(f"{y}.size")) * ((1 - similarity) / (1 + similarity)) + 1e-9

    def links_among(pairs):
        possible = checkpointed(possible_links(pairs, profiles, similarity))
        release_shuffles(spark)
        links = checkpointed(verified_links(possible, docs, similarity))
        release_shuffles(spark)
        return links

    tried = checkpointed(_pairs_with_first(members).where((F.col("id") != F.col("first")) & similar_size("size", "first_size"))
                         .select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    links = links_among(tried)
    codes = profile_codes(profiles)
    found = True
    while True:
        parts = connected_components(links)
        unconnected = checkpointed(_with_entries_before(_unconnected(members, parts)).join(codes, "id"))
        work = _open_pairs(unconnected)
        if not work.pairs:
            return parts
        every = not found or work.pairs <= PAIRS_PER_ROW * work.rows
        x = unconnected.alias("x")
        y = (unconnected if every else _likely_centres(unconnected, tried, links)).alias("y")
        pairs = checkpointed(
            x.join(y, F.expr("x.entry = y.entry and x.part != y.part" + " and x.id < y.id and not arrays_overlap(x.before, y.before)" * every))
            .where(similar_size("x.size", "y.size") & similar_code("x", "y"))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
            .join(tried, ["a", "b"], "left_anti"))
        more = links_among(pairs)
        if every:
            return connected_components(links.union(more))
        found = not more.isEmpty()
        tried, links = tried.union(pairs), links.union(more)


def _unconnected(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members, with the component they are in, of entries that hold several components.

    Of entries with the same members, as copied passages make them, only one is given.
    """
    placed = (members.select("entry", "id", "size").distinct()
              .join(parts.withColumnRenamed("node", "id"), "id", "left")
              .select("entry", "id", "size", F.coalesce("component", "id").alias("part")))
    held = [F.bit_xor(F.xxhash64("id")).alias("some"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("others"), F.count("*").alias("n")]
    split = placed.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high"), *held).where("low != high")
    return placed.join(split.groupBy("some", "others", "n").agg(F.min("entry").alias("entry")).select("entry"), "entry")


def _with_entries_before(members: DataFrame) -> DataFrame:
    """``members`` with the last few entries ``before`` each one among those of its document, in the order of entries.

    Documents that share one of them meet there or earlier, so the pair need not be made again.
    """
    order = Window.partitionBy("id").orderBy("entry").rowsBetween(-ENTRIES_BEFORE, -1)
    return members.withColumn("before", F.collect_list("entry").over(order))


def _open_pairs(unconnected: DataFrame):
    """Rows, and pairs of rows that share an entry but not a component."""
    per_part = unconnected.groupBy("entry", "part").agg(F.count("*").cast("double").alias("n"))
    per_entry = per_part.groupBy("entry").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("same"))
    return per_entry.agg(F.coalesce(F.sum("n"), F.lit(0.0)).alias("rows"),
                         F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("same")) / 2), F.lit(0.0)).alias("pairs")).first()


def _likely_centres(unconnected: DataFrame, tried: DataFrame, links: DataFrame) -> DataFrame:
    """For each entry the member whose comparisons so far most often found a similar document."""
    def ends(pairs, name):
        return pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias(name))

    rates = ends(tried, "tries").join(ends(links, "hits"), "id").select("id", (F.col("hits") / (F.col("tries") + 1)).alias("rate"))
    rated = unconnected.join(rates, "id", "left")
    best = F.max_by(F.struct(*(c for c in unconnected.columns if c != "entry")), F.struct(F.coalesce("rate", F.lit(0.0)), F.xxhash64("entry", "id")))
    return rated.groupBy("entry").agg(best.alias("best")).select("entry", "best.*")


def jaccard_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id it reaches by links.

    See ``link_documents`` for what links; a document without links is its own component.
    """
    docs, profiles = _profiled(docs, id_col, text_col)
    parts = _linked(docs, profiles, similarity).withColumnRenamed("node", "id")
    return profiles.join(parts, "id", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
