"""Brown class-based bigram language model: scores texts by the log-probability of their words.

Exchange clustering moves each word to the class that makes the corpus most probable. A word's
probability is that of its class after the previous class, times the word's share of its class.
The most frequent words, and groups of all others that end alike, are exchanged one by one first.
From their classes on, every word that occurs ``LEAST_COUNT`` times or more is exchanged by itself,
all of them at once in each round, by a table of the classes that stand beside it. Rarer words stay
with their ending. Counts of all words stay in a table; of classes, at most ``LISTED_WORDS`` are broadcast.
Texts are split into words once for all rounds, which read each text as a list of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.components import checkpointed, stored
from kedai.llm.words import STEP, Words, mix, split_words
from kedai.session import ensure_checkpoint_dir

CLASSES = 48
ENDINGS = 512
#: Least share of all tokens for a word to be exchanged among the first, so there are at most 2000.
UNIT_SHARE = 1 / 2000
#: Words from this count on have a class of their own, the most frequent four million if there are more.
LEAST_COUNT = 5
LISTED_WORDS = 4_000_000
ROUNDS = 10
WORD_ROUNDS = 2
SMOOTHING = 0.5
ROWS_AT_ONCE = 2048
#: Listed words whose neighbours one task counts together.
WORDS_AT_ONCE = 2048


def endings(words: Words) -> np.ndarray:
    """A number for the last three bytes of each word."""
    total = np.zeros(len(words.starts), np.uint64)
    for k in range(1, 4):
        inside = words.ends - k >= words.starts
        total = total * STEP + np.where(inside, words.data[np.maximum(words.ends - k, 0)] | 32, 0).astype(np.uint64)
    return (mix(total) % np.uint64(ENDINGS)).astype(np.int64)


def with_ends(words: Words, values: np.ndarray, end) -> np.ndarray:
    """The values of all words with ``end`` after those of each text."""
    return np.insert(values, words.bounds[1:], end)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; ``word`` is a 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(0))
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(endings(words)[first].astype(np.int32)), pa.array(n)],
                                  names=["word", "ending", "n"])

    rows = texts.mapInArrow(count, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each unit; the last unit, the end of a text, keeps the last class for itself.

    Units are visited from the most frequent on, each moving to the class that raises the
    corpus's log-likelihood most, until a round moves none or ``rounds`` are over.
    """
    order = np.argsort(-pairs[:-1].sum(1), kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order], of[-1] = np.arange(len(order)) % (classes - 1), classes - 1
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member

    def h(x):
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(rounds):
        moved = 0
        for u in order:
            own = pairs[u, u]
            after = np.bincount(of, pairs[u], classes)
            before = np.bincount(of, pairs[:, u], classes)
            old = of[u]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            gain = (h(between + after) - h(between)).sum(1) + (h(between.T + before) - h(between.T)).sum(1)
            same = np.diag(between)
            gain += h(same + after + before + own) + h(same) - h(same + after) - h(same + before)
            for total, more in ((between.sum(1), after.sum() + own), (between.sum(0), before.sum() + own)):
                gain -= h(total + more) - h(total)
            new = int(np.argmax(gain[:-1]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            of[u] = new
            moved += new != old
        if not moved:
            break
    return of


def find_words(listed: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The place of every word among ``listed``, which are hashes in order, and whether it is there."""
    if not len(listed):
        return np.zeros(len(words.hashes), np.int64), np.zeros(len(words.hashes), bool)
    at = np.minimum(np.searchsorted(listed, words.hashes), len(listed) - 1)
    return at, listed[at] == words.hashes


@dataclass
class Lexicon:
    """Hashes of the listed words in order, their counts and classes, and the classes of endings."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    ending_classes: np.ndarray

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word in the list, and whether it is there."""
        return find_words(self.words, words)

    def classes_of(self, words: Words, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Class of every token: each text's words, then its end."""
        classes = self.ending_classes[endings(words)]
        classes[known] = self.classes[at[known]]
        return with_ends(words, classes, CLASSES - 1)


def list_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes in order, counts and endings of the words that get a class of their own."""
    level = F.floor(F.log2("n") * 8)
    total, least = 0, None
    for r in sorted(counts.where(F.col("n") >= LEAST_COUNT).groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > LISTED_WORDS:
            break
        least = r.level
    listed = counts.where((F.col("n") >= LEAST_COUNT) & (level >= F.lit(least))).toArrow()
    words, number, ending = (listed[c].to_numpy() for c in ("word", "n", "ending"))
    order = np.argsort(words.view(np.uint64))
    return words[order].view(np.uint64), number[order], ending[order]


def number_words(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """One row ``tokens`` per text, 32-bit numbers that ``values_of_tokens`` gives meaning to.

    A token is the word's place in ``words``, which are hashes in order, or else its ending below
    zero. Each text closes with the lowest number.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = split_words(batch.column(0).slice(start, ROWS_AT_ONCE))
                at, known = find_words(shared.value, found)
                tokens = with_ends(found, np.where(known, at, -1 - endings(found)), -1 - ENDINGS).astype(np.int32)
                bounds = found.bounds + np.arange(len(found.bounds))
                yield pa.record_batch([pa.array([tokens[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:])], pa.binary())], names=["tokens"])

    return texts.mapInArrow(number, "tokens binary")


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of some texts at a time, one text after the other."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield np.frombuffer(b"".join(batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist()), np.int32)


def values_of_tokens(listed: np.ndarray, of_endings: np.ndarray, end: int) -> np.ndarray:
    """A table with the value of token t at t + ENDINGS + 1: that of the end of a text, of each ending and of each listed word."""
    return np.concatenate([[end], of_endings[::-1], listed]).astype(np.int64)


def count_pairs(tokens: DataFrame, values: np.ndarray) -> np.ndarray:
    """How often each value follows each other one, as a square matrix; the end of a text has the last value."""
    shared, size = tokens.sparkSession.sparkContext.broadcast(values), int(values[0]) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for some in read_tokens(batches):
            value = shared.value[some + (ENDINGS + 1)]
            total += np.bincount(np.roll(value, 1) * size + value, minlength=size * size)
        pairs = np.flatnonzero(total)
        for start in range(0, len(pairs), 100_000):
            some = pairs[start:start + 100_000]
            yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    rows = tokens.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return matrix.reshape(size, size)


def count_neighbours(tokens: DataFrame, classes: np.ndarray) -> DataFrame:
    """(part, beside, n): how often each class stands beside the listed words of a part, WORDS_AT_ONCE in order.

    ``beside`` and ``n`` are lists of 32-bit numbers. Of a word's 2 * CLASSES numbers in ``beside``, the
    first half stands for the class after it, the second for the class before it.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in read_tokens(batches):
            value = shared.value[some + (ENDINGS + 1)].astype(np.int32)
            at = np.flatnonzero(some >= 0)
            place = some[at] * np.int32(2 * CLASSES)
            keys, n = np.unique(np.concatenate([place + value[at + 1], place + np.int32(CLASSES) + value[at - 1]]), return_counts=True)
            part = keys // (2 * CLASSES * WORDS_AT_ONCE)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            last, n = np.append(first[1:], len(keys)), n.astype(np.int32)
            yield pa.record_batch([pa.array(part[first]), *(pa.array([x[i:j].tobytes() for i, j in zip(first, last)], pa.binary()) for x in (keys, n))],
                                  names=["part", "beside", "n"])

    return tokens.mapInArrow(count, "part int, beside binary, n binary")


def best_classes(after: np.ndarray, before: np.ndarray, old: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class in which each word's neighbours are most probable, by the counts of all other words.

    ``after`` and ``before`` have a row per word and a column per class; ``old`` is the words' present class.
    """
    gains = np.zeros((len(old), CLASSES))
    for beside, pairs in ((after, between), (before, between.T)):
        gains += beside @ np.log(pairs + SMOOTHING).T - beside.sum(1, keepdims=True) * np.log(pairs.sum(1) + SMOOTHING * CLASSES)
        others = np.maximum(pairs[old] - beside, 0) + SMOOTHING
        every = np.arange(len(old))
        gains[every, old] += (beside * (np.log(others) - np.log(others.sum(1, keepdims=True)))).sum(1)
        gains[every, old] -= (beside * (np.log(pairs[old] + SMOOTHING) - np.log(pairs.sum(1) + SMOOTHING * CLASSES)[old][:, None])).sum(1)
    return np.argmax(gains[:, :-1], axis=1)


def exchange_words(tokens: DataFrame, classes: np.ndarray, values: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The listed words' classes after each has moved to its best one, all at the same time.

    ``values`` has the present class of every token.
    """
    shared = tokens.sparkSession.sparkContext.broadcast((classes, between))

    def choose(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = key[0].as_py() * WORDS_AT_ONCE
        old = shared.value[0][first:first + WORDS_AT_ONCE]
        counts = np.zeros(len(old) * 2 * CLASSES)
        for batch in batches:
            for beside, n in zip(batch.column("beside"), batch.column("n")):
                counts[np.frombuffer(beside.as_buffer(), np.int32) - first * 2 * CLASSES] += np.frombuffer(n.as_buffer(), np.int32)
        counts = counts.reshape(len(old), 2 * CLASSES)
        best = best_classes(counts[:, :CLASSES], counts[:, CLASSES:], old, shared.value[1])
        yield pa.record_batch([pa.array(np.arange(first, first + len(old), dtype=np.int32)), pa.array(best.astype(np.int32))], names=["word", "class"])

    moved = checkpointed(count_neighbours(tokens, values).groupBy("part").applyInArrow(choose, "word int, class int")).toArrow()
    classes = classes.copy()
    classes[moved["word"].to_numpy()] = moved["class"].to_numpy()
    return classes


@dataclass
class ClassModel:
    """What tasks need to score a text, but for the counts of words that are not listed."""

    lexicon: Lexicon
    steps: np.ndarray
    totals: np.ndarray
    n_texts: int
    n_tokens: int
    base_total: float


def fit_class_model(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all ``texts`` (one column ``text``) and the table of word counts it goes with."""
    ensure_checkpoint_dir(texts.sparkSession)
    counts = checkpointed(count_words(texts))
    n_texts = texts.count()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    n_tokens, n_distinct = size.n + n_texts, size.distinct + bool(n_texts)
    words, number, ending = list_words(counts)
    often = number >= UNIT_SHARE * n_tokens
    units = ending.astype(np.int64)
    units[often] = ENDINGS + np.arange(often.sum())
    with stored(number_words(texts, words)) as tokens:
        pairs = count_pairs(tokens, values_of_tokens(units, np.arange(ENDINGS), ENDINGS + int(often.sum())))
        unit_classes = exchange_classes(pairs)
        member = np.eye(CLASSES)[unit_classes]
        between = member.T @ pairs @ member
        lexicon = Lexicon(words, number, unit_classes[units], unit_classes[:ENDINGS])
        values = values_of_tokens(lexicon.classes, lexicon.ending_classes, CLASSES - 1)
        for _ in range(WORD_ROUNDS if len(words) else 0):
            lexicon.classes = exchange_words(tokens, lexicon.classes, values, between)
            values = values_of_tokens(lexicon.classes, lexicon.ending_classes, CLASSES - 1)
            between = count_pairs(tokens, values)
    between += SMOOTHING
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toArrow()
    rare = np.full(ENDINGS, 2 * SMOOTHING)
    rare[by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy() + SMOOTHING * (by_ending["distinct"].to_numpy() + 1)
    np.subtract.at(rare, ending, number + SMOOTHING)
    mass = np.bincount(lexicon.ending_classes, rare, CLASSES) + np.bincount(lexicon.classes, number + SMOOTHING, CLASSES)
    mass[-1] += n_texts + SMOOTHING
    return ClassModel(lexicon, np.log10(between / between.sum(1, keepdims=True)), np.log10(mass + 1e-9), n_texts, n_tokens,
                      n_tokens + SMOOTHING * (n_distinct + 1)), counts.select("word", "n")


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id: token counts and log10 probabilities of its text.

    The model learns from the rows where ``training`` holds. Tokens are the words, A-Z in lower
    case, and one end per text. ``n_known`` counts tokens seen in training, ``train_tokens`` all
    training tokens; ``base_score`` is that of single words with additive smoothing, ``score`` the
    class model's. NULL and empty texts have only their end. Rows that repeat an id are scored
    together, as one document of several texts; other columns are not carried.
    """
    texts = docs.where(training).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model, counts = fit_class_model(texts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                words = split_words(rows.column(1))
                at, known = m.lexicon.find(words)
                classes = m.lexicon.classes_of(words, at, known)
                logs = np.zeros(len(at))
                logs[known] = np.log10(m.lexicon.counts[at[known]] + SMOOTHING)
                logs = with_ends(words, logs, np.log10(m.n_texts + SMOOTHING))
                bounds = (words.bounds + np.arange(len(words.bounds)))[:-1]
                steps = np.add.reduceat(m.steps[np.roll(classes, 1), classes] - m.totals[classes], bounds)
                text = np.repeat(np.arange(rows.num_rows), np.diff(words.bounds))
                n_known = np.bincount(text[known], minlength=rows.num_rows) + (m.n_texts > 0)
                rest = np.flatnonzero(~known)
                rest = rest[np.lexsort((words.hashes[rest], text[rest]))]
                new = np.ones(len(rest), bool)
                new[1:] = (words.hashes[rest[1:]] != words.hashes[rest[:-1]]) | (text[rest[1:]] != text[rest[:-1]])
                n = np.diff(np.append(np.flatnonzero(new), len(rest)))
                rest = rest[new]
                empty = np.zeros(len(rest))
                place = np.concatenate([np.arange(rows.num_rows), text[rest]])
                columns = [np.concatenate([mix(np.arange(rows.num_rows, dtype=np.uint64)), words.hashes[rest]]).view(np.int64),
                           np.concatenate([np.zeros(rows.num_rows, np.int64), n]),
                           np.concatenate([np.diff(words.bounds) + 1, empty.astype(np.int64)]),
                           np.concatenate([n_known, empty.astype(np.int64)]),
                           np.concatenate([np.add.reduceat(logs, bounds), empty]), np.concatenate([steps, empty])]
                yield pa.record_batch([rows.column(0).take(pa.array(place)), *map(pa.array, columns)],
                                      names=["id", "word", "times", "tokens", "known", "logs", "steps"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = source.mapInArrow(score, f"id {source.schema['id'].dataType.simpleString()}, word long, times long, tokens long, "
                                     "known long, logs double, steps double")
    found = parts.join(counts, "word", "left")
    logs = F.col("logs") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    sums = found.groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum(F.col("known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(logs).alias("logs"), F.sum("steps").alias("steps"))
    return sums.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                       (F.col("logs") - F.col("n_tokens") * float(np.log10(model.base_total))).alias("base_score"),
                       (F.col("logs") + F.col("steps")).alias("score"))
