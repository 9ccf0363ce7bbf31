"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are looked up by hash in an embedding table; filters one, two and three words wide slide
over the whole text, and the strongest answer of each filter feeds a logistic output. The
threshold is calibrated for each language as read from the text itself, then moved to one common
score, so callers compare every text with the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.quality_rules import STOP_WORDS
from kedai.llm.words import split_words

DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
ROWS_AT_ONCE = 256


@dataclass
class TextClassifier:
    """Weights of the classifier; row 0 of ``embeddings`` is the zero vector of unknown words."""

    words: np.ndarray
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float
    language_words: list[np.ndarray]
    thresholds: np.ndarray
    common_threshold: float = 0.7

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding row of each word."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def languages(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Language with most function words in each text; the first of equals, also without any."""
        counts = [np.diff(np.concatenate([[0], np.cumsum(np.isin(hashes, w))])[bounds]) for w in self.language_words]
        return np.argmax(counts, axis=0)

    def convolve(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Padded rows, starts of texts, every filter's answer at every word, and the strongest per text."""
        pad = max(WIDTHS)
        counts = np.diff(bounds)
        starts = bounds[:-1] + pad * np.arange(len(counts))
        padded = np.zeros(len(rows) + pad * len(counts), np.int64)
        padded[np.arange(len(rows)) + np.repeat(pad * np.arange(len(counts)), counts)] = rows
        vectors = self.embeddings[padded]
        answers = np.tile(self.biases, (len(padded), 1))
        for k, (width, kernel) in enumerate(zip(WIDTHS, self.kernels, strict=True)):
            own = answers[:, k * FILTERS:(k + 1) * FILTERS]
            for j in range(width):
                own[:len(padded) - j] += vectors[j:] @ kernel[j]
        return padded, starts, answers, np.maximum.reduceat(answers, starts, axis=0)

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.maximum(self.convolve(rows, bounds)[3], 0) @ self.output + self.intercept

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score from 0 to 1 of each text; at ``common_threshold`` and above it counts as toxic."""
        words = split_words(texts)
        raw = self.logits(self.lookup(words.hashes), words.bounds)
        common = np.log(self.common_threshold / (1 - self.common_threshold))
        shifted = raw - self.thresholds[self.languages(words.hashes, words.bounds)] + common
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30).astype(np.float64)))


def _word_hashes(text: str) -> np.ndarray:
    return np.unique(split_words(pa.array([text])).hashes)


def train_classifier(texts: pa.Array, labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.02,
                     min_texts: int = 3, seed: int = 7) -> TextClassifier:
    """Fits the classifier; words in fewer than ``min_texts`` texts stay unknown.

    A word's embedding starts from how much more often it is found in toxic texts than chance
    would have it. Without texts of both labels every text scores alike, below the threshold.
    """
    random = np.random.default_rng(seed)
    words, labels = split_words(texts), labels.astype(np.float32)
    text_of = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
    pairs = np.unique(np.stack([words.hashes, text_of.astype(np.uint64)], 1), axis=0) if len(text_of) else np.zeros((0, 2), np.uint64)
    known, index, found = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    toxic = np.bincount(index, labels[pairs[:, 1].astype(np.int64)], len(known)) if len(known) else np.zeros(0)
    expected = found * (labels.mean() if len(labels) else 0)
    often = found >= min_texts
    excess = ((toxic - expected) / np.sqrt(expected + 1))[often]
    embeddings = np.zeros((int(often.sum()) + 1, DIMENSIONS), np.float32)
    embeddings[1:] = random.normal(0, 0.02, (len(excess), DIMENSIONS))
    embeddings[1:, 0] += np.clip(np.sign(excess) * np.maximum(np.abs(excess) - 1, 0) / 4, -1, 2)
    model = TextClassifier(
        known[often], embeddings, [random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(FILTERS * len(WIDTHS), np.float32), np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -2.0,
        [_word_hashes(w) for w in STOP_WORDS.values()], np.zeros(len(STOP_WORDS), np.float32))
    if not 0 < labels.sum() < len(labels):
        model.thresholds[:] = 10
        return model
    rows = model.lookup(words.hashes)
    fitted = random.random(len(labels)) < 0.8
    for epoch in range(epochs):
        step = rate / (1 + epoch / 4)
        order = random.permutation(np.flatnonzero(fitted))
        for start in range(0, len(order), batch):
            _descend(model, rows, words.bounds, order[start:start + batch], labels, step)
    _calibrate(model, rows, words, labels, fitted)
    return model


def _descend(model: TextClassifier, rows: np.ndarray, bounds: np.ndarray, chosen: np.ndarray, labels: np.ndarray,
             step: float) -> None:
    """One gradient step on the chosen texts; only the strongest answer of each filter passes gradient."""
    own = [rows[bounds[i]:bounds[i + 1]] for i in chosen]
    own_bounds = np.concatenate([[0], np.cumsum([len(r) for r in own])])
    padded, starts, answers, strongest = model.convolve(np.concatenate(own), own_bounds)
    pooled = np.maximum(strongest, 0)
    error = 1 / (1 + np.exp(-(pooled @ model.output + model.intercept))) - labels[chosen]
    inner = error[:, None] * model.output * (strongest > 0)
    model.output -= step * (error @ pooled + 0.001 * model.output)
    model.intercept -= step * float(error.sum())
    model.biases -= step * inner.sum(0)
    ends = np.append(starts[1:], len(padded))
    places = np.array([answers[a:b].argmax(0) + a for a, b in zip(starts, ends, strict=True)])
    for k, width in enumerate(WIDTHS):
        columns = slice(k * FILTERS, (k + 1) * FILTERS)
        for j in range(width):
            at = padded[np.minimum(places[:, columns] + j, len(padded) - 1)]
            slope = inner[:, columns]
            kernel_slope = np.einsum("tf,tfd->df", slope, model.embeddings[at])
            word_slope = slope[:, :, None] * model.kernels[k][j].T[None]
            np.subtract.at(model.embeddings, at.ravel(), step * word_slope.reshape(-1, DIMENSIONS))
            model.kernels[k][j] -= step * kernel_slope
    model.embeddings[0] = 0


def _calibrate(model: TextClassifier, rows: np.ndarray, words, labels: np.ndarray, fitted: np.ndarray) -> None:
    """Sets each language's threshold to the best F1 on texts kept out of training, pulled towards the overall one."""
    raw = np.concatenate([model.logits(rows[a:b], np.array([0, b - a])) for a, b in zip(words.bounds, words.bounds[1:])])
    languages = model.languages(words.hashes, words.bounds)

    def best(mask):
        values, truth = raw[mask], labels[mask]
        order = np.argsort(-values, kind="stable")
        hits = np.cumsum(truth[order])
        f1 = 2 * hits / (np.arange(1, len(order) + 1) + truth.sum())
        top = int(np.argmax(f1))
        below = values[order[top + 1]] if top + 1 < len(order) else values[order[top]] - 1
        return (values[order[top]] + below) / 2

    held = ~fitted if 0 < labels[~fitted].sum() < (~fitted).sum() else np.ones_like(fitted)
    overall = best(held)
    for language in range(len(model.thresholds)):
        own = held & (languages == language)
        positives = labels[own].sum()
        weight = positives / (positives + 10)
        model.thresholds[language] = overall if not positives else weight * best(own) + (1 - weight) * overall


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int, label: str = "toxic",
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[pa.Array, np.ndarray]:
    """At most ``rows`` labelled texts, chosen by a hash of their id among ``usable`` labels.

    Labels that are NULL and texts that are missing are left out.
    """
    order = F.xxhash64(F.col(id_col))
    chosen = (labels.where(F.col(label).isNotNull() & usable).select(id_col, F.col(label).cast("int").alias("label"))
              .orderBy(order, id_col).limit(rows))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).where("text is not null")
    table = texts.orderBy(order, id_col).select("text", "label").toArrow()
    return table["text"].combine_chunks(), table["label"].to_numpy()


def score_toxicity(docs: DataFrame, model: TextClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score`` of its whole text.

    NULL and empty texts score as texts without known words. Repeated rows score alike; other
    columns of ``docs`` are not carried and never enter the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                yield pa.record_batch([rows.column(0), pa.array(shared.value.scores(rows.column(1)))], names=["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, score double"
    return source.mapInArrow(score, schema).withColumnRenamed("id", id_col)
