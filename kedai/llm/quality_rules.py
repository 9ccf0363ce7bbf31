"""Quality rules for documents: one threshold table compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so a document is judged where it is
read: no user function, no shuffle, and memory bounded by the largest document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of the four languages the rules are meant for.
STOP_WORDS = {
    "en": "the of and to in is a that for on with as by from at be this was are it",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}


@dataclass(frozen=True)
class Threshold:
    """A document passes while ``low <= metric <= high``; a missing bound is open."""

    metric: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("repeat_word_ratio", high=0.5),
    Threshold("symbol_ratio", high=0.3),
    Threshold("mean_word_chars", low=2, high=15),
    Threshold("stop_word_ratio", low=0.03),
    Threshold("dup_line_ratio", high=0.5),
)


def _shift_left(x: Column, n: Column) -> Column:
    return F.call_function("shiftleft", x, n)


def _shift_right(x: Column, n: Column) -> Column:
    return F.call_function("shiftright", x, n)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, line feed, vertical tab, form feed, return."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def _packed_windows(words: Column) -> Column:
    """Sorted three-word windows, each one long: a hash in the high bits, its position in the low ones."""
    def windows(bits):
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: _shift_left(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i))

    packed = F.when(F.size(words) > 3, _let(_position_bits(words), windows))
    return F.sort_array(F.coalesce(packed, F.array().cast("array<bigint>")))


def _position_bits(words: Column) -> Column:
    return F.length(F.bin(F.size(words).cast("long")))


def _repeated_window_words(words: Column, packed: Column, bits: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Equal windows are neighbours in ``packed``; neighbours count as equal only if their words are.
    """
    mask = _shift_left(F.lit(1).cast("long"), bits) - 1

    def position(k):
        return F.get(packed, k).bitwiseAND(mask).cast("int")

    def equal_to_next(k):
        return ((_shift_right(F.get(packed, k).bitwiseXOR(F.get(packed, k + 1)), bits) == 0)
                & (F.slice(words, position(k) + 1, 3) == F.slice(words, position(k + 1) + 1, 3)))

    hits = F.filter(F.sequence(F.lit(0), F.size(packed) - 2), equal_to_next)
    covered = F.transform(hits, lambda k: F.array(*[position(k + j) + i for j in range(2) for i in range(3)]))
    return F.when(F.size(packed) > 1, F.size(F.array_distinct(F.flatten(covered)))).otherwise(0).cast("long")


def text_measures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and whole-text counts of each document; NULL text counts as empty.

    Each step adds columns that the next uses several times, so Spark computes them once.
    """
    plain = {w for words in STOP_WORDS.values() for w in words.split()}
    stop = sorted(plain | {w.capitalize() for w in plain})
    text, words, packed, bits = F.col("text"), F.col("words"), F.col("packed"), F.col("bits")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("id", "text", words_of(text).alias("words"), lines.alias("lines"))
            .select("id", "text", "words", "lines", _position_bits(words).alias("bits"),
                    _packed_windows(words).alias("packed"))
            .select("id",
                    F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    _repeated_window_words(words, packed, bits).alias("n_repeat_words"),
                    F.size(F.filter(words, lambda x: x.isin(stop))).cast("long").alias("n_stop_words")))


def metrics() -> dict[str, Column]:
    """The ratios that thresholds name; a ratio over nothing is NULL and passes."""
    def share(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    return {
        "n_words": F.col("n_words"),
        "repeat_word_ratio": share("n_repeat_words", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
        "stop_word_ratio": share("n_stop_words", "n_words"),
        "dup_line_ratio": share("n_dup_lines", "n_lines"),
    }


def passes(thresholds: tuple[Threshold, ...]) -> Column:
    """The threshold table as one boolean expression over the columns of ``text_measures``."""
    values, ok = metrics(), F.lit(True)
    for t in thresholds:
        if t.low is not None:
            ok = ok & F.coalesce(values[t.metric] >= t.low, F.lit(True))
        if t.high is not None:
            ok = ok & F.coalesce(values[t.metric] <= t.high, F.lit(True))
    return ok


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """One row per document: id, its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeated, whatever the thresholds.
    NULL and empty texts have zero counts and fail it. Repeated rows are judged alike; other
    columns of ``docs`` are not carried.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_measures(docs, id_col, text_col).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes(thresholds)).alias("kept"), "n_stop_words", "n_lines")


def keep_good(docs: DataFrame, text_col: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    judged = judge_quality(docs.select(F.struct("*").alias("document"), F.col(text_col).alias("whole_text")),
                           "document", "whole_text", thresholds)
    # A row number holds the filter above the measures; Spark would otherwise compute them again inside it.
    numbered = judged.select("document", "kept", F.monotonically_increasing_id().alias("row"))
    return numbered.where("kept and row >= 0").select("document.*")
