"""Finds licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings do not change a
licence, so they are normalised away; what is left is digested whole and hash-joined with the
digests of known texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.license_texts import LICENSE_DIGESTS, LICENSE_NAMES, LICENSE_TEXTS, LICENSE_TITLES, NOTICE_FORMS

#: Spellings and signs that mean the same in a licence.
EQUIVALENTS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "non-infringement": "noninfringement",
    "organisation": "organization",
    "sub-license": "sublicense",
    "copyright owner": "copyright holder",
    "http://": "https://",
    "&": "and",
}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©|all rights reserved)(?! (?:holder|notice)).*$"


def canonical_lines(text: Column) -> Column:
    """The text in canonical form, line by line; copyright lines are left empty."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, same in EQUIVALENTS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(same))
    return F.transform(F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), "\n"), lambda line: F.trim(line))


def canonical_text(lines: Column) -> Column:
    """The canonical lines as one text."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def known_digests(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``license`` and ``digest`` of each known text; ``texts`` adds own ones by licence name."""
    notices = [(name, form.format(title)) for name, titles in LICENSE_NAMES.items() for title in titles for form in NOTICE_FORMS]
    titled = [(name, f"{title}\n{LICENSE_TEXTS[name]}") for name, titles in LICENSE_TITLES.items() for title in titles]
    rows = spark.createDataFrame([*LICENSE_TEXTS.items(), *titled, *notices, *(texts or {}).items()], "license string, text string")
    long = spark.createDataFrame([(name, digest) for name, digests in LICENSE_DIGESTS.items() for digest in digests], "license string, digest string")
    canonical = canonical_text(canonical_lines(F.col("text")))
    return rows.select("license", F.sha2(canonical, 256).alias("digest")).union(long).groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence text found: id, ``line`` (0-based, NULL for the whole text) and ``license``.

    A document's whole text and each of its lines are looked up. ``known`` has one row per digest
    and is broadcast: it holds the licences a caller lists, not data. NULL and empty texts have
    no licence. Repeated rows repeat their licences; other columns of ``docs`` are not carried.
    """
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.coalesce(F.col(text_col), F.lit(""))).alias("lines"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), canonical_text(F.col("lines")).alias("text")))
    each = F.transform("lines", lambda text, i: F.struct(i.alias("line"), text.alias("text")))
    units = lines.select("id", F.explode(F.when(F.size("lines") > 1, F.concat(whole, each)).otherwise(whole)).alias("unit"))
    digests = units.where(F.col("unit.text") != "").select("id", "unit.line", F.sha2(F.col("unit.text"), 256).alias("digest"))
    return digests.join(F.broadcast(known), "digest").select(F.col("id").alias(id_col), "line", "license")
