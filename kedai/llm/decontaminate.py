"""Finds benchmark items inside documents: a MinHash containment search, then an exact check.

An item is described by the few smallest hashes of its word shingles. How many are kept grows
with the item's size partition, just enough that a document holding the wanted share of the item
cannot miss all of them, however long the document is. Only documents with such a hash are
compared with the item's shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.quality_rules import words_of

SHINGLE_WORDS = 5
PARTITION_WIDTH = 8
BROADCAST_HASHES = 4_000_000


def _each_shingle(words: Column, make) -> Column:
    """``make(i)`` for the start of every run of words; an empty array where there is none."""
    made = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), make)
    return F.when(F.size(words) >= SHINGLE_WORDS, made)


def shingle_hashes(words: Column) -> Column:
    return _each_shingle(words, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))


def shingle_texts(words: Column) -> Column:
    return _each_shingle(words, lambda i: F.array_join(F.slice(words, i + 1, SHINGLE_WORDS), " "))


def _words(text: Column) -> Column:
    return words_of(F.lower(F.coalesce(text, F.lit(""))))


def item_sketches(items: DataFrame, share: float) -> DataFrame:
    """(item, hash): the smallest shingle hashes of each item, more for larger size partitions."""
    largest = F.ceil(F.size("hashes") / PARTITION_WIDTH) * PARTITION_WIDTH
    kept = (F.floor(largest * F.lit(1 - share) + F.lit(1e-9)) + 1).cast("int")
    return (items.select("item", F.sort_array(F.array_distinct(shingle_hashes(F.col("words")))).alias("hashes"))
            .where("hashes is not null").select("item", F.explode(F.slice("hashes", 1, kept)).alias("hash")).distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, doc_id: str = "doc_id", doc_text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item it holds: both ids and ``containment``.

    ``containment`` is the part of the item's distinct five-word shingles, in lower case, that the
    document has; it is at least ``share``. Texts that are NULL or have fewer than five words
    hold nothing and are never found. Rows that repeat an id count as alternatives: the pair is
    reported once, with the highest containment. Other columns are not carried.
    """
    sources = docs.select(F.col(doc_id).alias("doc"), F.col(doc_text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("words"))
    sketches = item_sketches(items, share)
    size = sketches.agg(F.count("*").alias("n"), F.max("hash").alias("highest")).first()
    hashes = (sources.select("doc", _words(F.col("text")).alias("words"))
              .select("doc", F.explode(shingle_hashes(F.col("words"))).alias("hash")))
    small = size.n <= BROADCAST_HASHES
    candidates = (hashes.where(F.col("hash") <= F.lit(size.highest if size.n else 0))
                  .join(F.broadcast(sketches) if small else sketches, "hash").select("doc", "item").distinct())
    parts = items.select("item", F.array_distinct(shingle_texts(F.col("words"))).alias("parts")).where("parts is not null")
    pairs = (candidates.join(sources, "doc").join(F.broadcast(parts) if small else parts, "item")
             .select("doc", "item", "parts", _words(F.col("text")).alias("words")))
    held = F.size(F.array_intersect("parts", shingle_texts(F.col("words")))) / F.size("parts")
    # Filtering before the aggregation would make Spark repeat the word split for every shingle.
    return (pairs.groupBy(F.col("doc").alias(doc_id), F.col("item").alias(item_id)).agg(F.max(held).alias("containment"))
            .where(F.col("containment") >= share - 1e-9))
