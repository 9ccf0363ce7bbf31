import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kedai.llm import queries
from kedai.llm.class_lm import CLASSES, ENDINGS, best_classes, count_pairs, fit_class_model, number_words, score_texts, values_of_tokens
from kedai.llm.toxicity import score_toxicity, train_classifier
from kedai.llm.words import split_words
from tests.oracle import data_dir


def test_class_model_beats_single_words_on_held_out_texts(spark):
    folder = data_dir("sf0.01")
    rows = queries.text_scores(spark, folder).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b"\n"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    counts = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in texts[r.doc_id])
        assert math.isclose(base, r.base_score, rel_tol=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(texts[r.doc_id]), sum(w in counts for w in texts[r.doc_id]))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_chances_of_different_texts_stay_below_one(docs_of):
    training = [(1, "a b a b a b"), (2, "b a c"), (3, "c a")]
    trials = [(10, ""), (11, "a"), (12, "b"), (13, "c")]
    scores = {r.doc_id: r.score for r in score_texts(docs_of(*training, *trials), F.col("doc_id") < 10).collect()}
    assert 10 ** scores[10] + sum(10 ** scores[i] for i in (11, 12, 13)) < 1


def test_every_word_of_five_or_more_has_its_own_class(spark):
    """Made-up texts in which nouns follow articles; equal endings must not decide their classes."""
    texts = [(f"the n{i}ox saw a v{i}ox",) for i in range(30) for _ in range(5)] + [("once here",)]
    model, counts = fit_class_model(spark.createDataFrame(texts, "text string"))
    assert len(model.lexicon.words) == counts.where("n >= 5").count() == 63
    assert np.isclose((10 ** model.steps).sum(1), 1).all() and (model.lexicon.classes < CLASSES - 1).all()


def test_texts_are_read_as_numbers_of_words(spark):
    listed = np.sort(split_words(pa.array(["a b"])).hashes)
    a, b = np.searchsorted(listed, split_words(pa.array(["a b"])).hashes)
    tokens = number_words(spark.createDataFrame([("A b a",), ("",), ("b rare",)], "text string"), listed)
    values = np.zeros(2, np.int64)
    values[[a, b]] = 0, 1
    pairs = count_pairs(tokens, values_of_tokens(values, np.full(ENDINGS, 2), 3))
    assert pairs.tolist() == [[0, 1, 0, 1], [1, 0, 1, 0], [0, 0, 0, 1], [1, 1, 0, 1]]


def test_a_word_moves_to_the_class_its_neighbours_expect():
    between = np.zeros((CLASSES, CLASSES))
    between[0, 1] = between[2, 3] = 100
    after, before = np.zeros((2, CLASSES)), np.zeros((2, CLASSES))
    after[0, 3], before[1, 0] = 5, 5
    assert best_classes(after, before, np.array([7, 7]), between).tolist() == [2, 1]


def test_rows_of_one_id_are_scored_together(docs_of):
    rows = docs_of((1, "a b"), (1, "a b"), (2, "a b"))
    scores = {r.doc_id: r for r in score_texts(rows, F.lit(True)).collect()}
    assert len(scores) == 2 and math.isclose(scores[1].score, 2 * scores[2].score) and scores[1].n_tokens == 6
    assert score_texts(rows.limit(0), F.lit(True)).count() == 0


def test_class_model_of_nothing(docs_of):
    rows = score_texts(docs_of((1, None), (2, "a b")), F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in rows} == {(1, 1, 0), (2, 3, 0)}


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    rows = scored.select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.8 * sum(r.toxic for r in rows) and hits >= 0.8 * sum(r.predicted for r in rows)


def test_toxicity_without_labels_or_text(docs_of):
    model = train_classifier(pa.array([], pa.string()), np.zeros(0))
    rows = score_toxicity(docs_of((1, None), (2, ""), (3, "word " * 5000)), model).collect()
    assert len(rows) == 3 and all(0 <= r.score < 0.7 for r in rows)
