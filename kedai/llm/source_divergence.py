"""Compares the word use of sources: which ones differ most, and by which terms.

Terms of a language get ids, and each source becomes a segment tree over them: a leaf holds how
often the source uses a term, a node its two halves. Equal subtrees are one node, in all trees of a
language. Two trees are compared by walking down both at once; places where the same two nodes
meet are counted and walked once, so stretches of terms that both sources never or rarely use cost
next to nothing. Terms are dealt out to blocks, each with its own trees, so no task holds a whole
vocabulary; what the trees of the blocks differ by is added up.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import ensure_checkpoint_dir

#: A-Z, a-z and all characters beyond ASCII, as bytes of text whose A-Z are lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Probabilities are whole numbers out of this many.
SCALE = 1_000_000_000
#: Added to every count, so no term has probability 0.
SMOOTHING = 5
TERMS_AT_ONCE = 500_000
#: Most leaves of all trees of a block.
BLOCK_LEAVES = 1 << 17


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): how often the texts use each term, and how many of them do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, docs_with = defaultdict(Counter), defaultdict(Counter)

        def rows():
            found = [(lang, source, term.decode(), n, docs_with[lang, source][term])
                     for (lang, source), terms in uses.items() for term, n in terms.items()]
            uses.clear()
            docs_with.clear()
            return pa.record_batch(list(map(pa.array, zip(*found))), names=["lang", "source", "term", "n", "n_docs"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = TERM.findall(text.encode().lower())
                uses[lang, source].update(terms)
                docs_with[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > TERMS_AT_ONCE:
                yield rows()
        if any(uses.values()):
            yield rows()

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def probability(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / total), by long division in steps that fit into 64 bits."""
    rest, quotient = counts + SMOOTHING, 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digit
    return quotient + 1


class TermTrees:
    """Segment trees over the columns of ``counts``, one for each row, that share equal subtrees."""

    def __init__(self, counts: np.ndarray):
        depth = (counts.shape[1] - 1).bit_length()
        counts = np.pad(counts, ((0, 0), (0, (1 << depth) - counts.shape[1])), constant_values=-1)
        self.values, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.levels: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            halves, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append(np.stack(np.divmod(halves, size), axis=1))
        self.roots = nodes[:, 0]

    def walk(self, left: int, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Walks down the tree ``left`` together with each tree of ``right``.

        Gives the pairs of counts that meet: the place in ``right``, both counts, and at how many terms.
        """
        tree, ours, theirs = np.arange(len(right)), np.repeat(self.roots[left], len(right)), self.roots[right]
        times = np.ones(len(right), np.int64)
        for halves in reversed(self.levels):
            size = int(halves.max()) + 1
            pairs = ((tree[:, None] * size + halves[ours]) * size + halves[theirs]).ravel()
            pairs, same = np.unique(pairs, return_inverse=True)
            times = np.bincount(same.ravel(), np.repeat(times, 2)).astype(np.int64)
            tree, theirs = np.divmod(pairs, size)
            tree, ours = np.divmod(tree, size)
        real = (self.values[ours] >= 0) & (self.values[theirs] >= 0)
        return tree[real], self.values[ours[real]], self.values[theirs[real]], times[real]

    def places(self, left: int, right: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms that ``left`` uses, with its count and that of ``right``; subtrees without any are skipped."""
        unused = self.values <= 0
        skipped = [unused]
        for halves in self.levels:
            skipped.append(skipped[-1][halves].all(axis=1))
        place, ours, theirs = np.zeros(1, np.int64), self.roots[[left]], self.roots[[right]]
        for halves, unused in zip(reversed(self.levels), reversed(skipped[:-1])):
            place = (place[:, None] * 2 + [0, 1]).ravel()
            ours, theirs = halves[ours].ravel(), halves[theirs].ravel()
            used = ~unused[ours]
            place, ours, theirs = place[used], ours[used], theirs[used]
        return place, self.values[ours], self.values[theirs]


def _compare_block(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Differences between all sources over the terms of one block, and each source's most overused terms.

    Rows without a term name the sources and their totals, in all the language's.
    """
    groups = rows[rows["term"].isna()].sort_values("source")
    sources, totals = groups["source"].to_numpy(), groups["total"].to_numpy()
    found = rows[rows["term"].notna()]
    terms, term = np.unique(found["term"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(sources) + 1, len(terms)), np.int64)
    counts[np.searchsorted(sources, found["source"].to_numpy()), term] = found["n"]
    counts[-1] = counts.sum(axis=0)
    order = np.argsort(-counts[-1], kind="stable")
    trees, names, results = TermTrees(counts[:, order]), terms[order], []
    for i, source in enumerate(sources):
        others = np.arange(i + 1, len(sources))
        if len(others):
            tree, ours, theirs, times = trees.walk(i, others)
            apart = np.abs(probability(ours, totals[i]) - probability(theirs, totals[others][tree])) * times
            summed = np.zeros(len(others), np.int64)
            np.add.at(summed, tree, apart)
            results += [("pair", source, sources[other], value) for other, value in zip(others, summed)]
            results += [("pair", sources[other], source, value) for other, value in zip(others, summed)]
        place, ours, whole = trees.places(i, len(sources))
        more = probability(ours, totals[i]) - probability(whole, int(groups["lang_total"].iloc[0]))
        best = sorted(zip(-more[more > 0], names[place[more > 0]]))[:top]
        results += [("term", source, name, -less) for less, name in best]
    return pd.DataFrame(results, columns=["part", "source", "item", "value"]).assign(lang=rows["lang"].iloc[0])


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how sources of a language differ.

    In part ``pair`` the item is another source, and the value adds up the differences between the
    probabilities of all terms; in part ``term`` it is one of the ``top`` terms that the source uses
    more than its language does, with the difference. Only terms in at least ``least_docs`` documents
    of the language count. Ranks start at 1 with the largest value, equal ones in the order of their
    items. NULL languages, sources and texts are empty strings. A source without terms is compared
    like any other; without any terms in the language all differences are 0. The only source of a
    language has no rows in part ``pair``. Repeated rows count each time; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = count_terms(docs)
    per_term = counted.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = per_term.where(F.col("n_docs") >= least_docs).select("lang", "term", "uses").checkpoint()

    groups = docs.select("lang", "source").distinct()
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    uses = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("uses"))
    groups = (groups.join(uses, ["lang", "source"], "left").join(vocabulary, "lang", "left")
              .select("lang", "source", F.coalesce("uses", F.lit(0)).alias("uses"), F.coalesce("terms", F.lit(0)).alias("terms")).checkpoint())
    sizes = groups.groupBy("lang").agg(
        F.sum("uses").alias("lang_uses"), F.max("terms").alias("terms"),
        F.ceil(F.max("terms") * (F.count("*") + 1) / BLOCK_LEAVES).alias("blocks")).where("terms > 0")

    smoothed = F.col("terms") * SMOOTHING
    totals = groups.drop("terms").join(sizes, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"),
        F.lit(0).cast("long").alias("n"), (F.col("uses") + smoothed).alias("total"), (F.col("lang_uses") + smoothed).alias("lang_total"))
    leaves = kept.join(F.broadcast(sizes.select("lang", "blocks")), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "term", F.explode("uses").alias("use")).select(
        "lang", "block", "use.source", "term", "use.n", F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("lang_total"))
    compared = totals.union(leaves).groupBy("lang", "block").applyInPandas(
        lambda rows: _compare_block(rows, top), "lang string, source string, part string, item string, value long")

    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    summed = compared.union(pairs.select("lang", "source", F.lit("pair"), "item", F.lit(0).cast("long")))
    summed = summed.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return summed.select("*", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
