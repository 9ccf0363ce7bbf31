"""Jobs ``(spark, tables_dir)`` that apply each text operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.bpe import encode_documents
from kedai.llm.class_lm import score_texts
from kedai.llm.decontaminate import find_leaks
from kedai.llm.html_text import extract_main_text
from kedai.llm.jaccard_join import jaccard_classes
from kedai.llm.licenses import known_digests, scan_licenses
from kedai.llm.passages import repeated_paragraphs
from kedai.llm.quality_rules import judge_quality
from kedai.llm.repeated_strings import remove_repeated_strings
from kedai.llm.source_divergence import source_divergence
from kedai.llm.toxicity import labelled_sample, score_toxicity, train_classifier
from kedai.llm.url_rules import UrlRule, judge_urls
from kedai.llm.vector_codes import encode_vectors, fit_codebooks
from kedai.operators.joins import bounded_broadcast
from kedai.session import ensure_checkpoint_dir

#: Entries of the url list: allowed and blocked hosts, some only below a language folder.
URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the url list for every page, with the entry that decided it."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_documents(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices found in every document."""
    return scan_licenses(_table(spark, tables_dir, "documents"), known_digests(spark))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str, training_rows: int = 5000) -> DataFrame:
    """Toxicity of every document, from a classifier fitted on at most ``training_rows`` labels.

    A third of the ids, marked ``held_out``, never takes part in the fitting.
    """
    docs = _table(spark, tables_dir, "documents")
    texts, labels = labelled_sample(docs, _table(spark, tables_dir, "labels"), _fold(3) != 1, training_rows)
    model = train_classifier(texts, labels)
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= model.common_threshold).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with a passage that other documents repeat, and where."""
    return repeated_paragraphs(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies, direct or through others."""
    return jaccard_classes(_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a class model that never saw a fifth of them."""
    held_out = _fold(5) == 1
    scores = score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words each one overuses."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as eight codebook indexes, with its error and the one of all vectors with its label."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors)
    ensure_checkpoint_dir(spark)
    codes = encode_vectors(vectors, codebooks).checkpoint()
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(bounded_broadcast(errors), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that an earlier one has too."""
    return remove_repeated_strings(_table(spark, tables_dir, "documents")).drop("kept")
