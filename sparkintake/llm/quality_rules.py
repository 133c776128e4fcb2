"""Quality rules on texts as projections of built-in functions.

A table of thresholds is compiled into one Spark expression over length, symbol,
stop-word and line ratios, so a rule is changed by changing a number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"

# Frequent function words by language.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that", "is", "for", "was", "with"],
    "de": ["der", "die", "und", "von", "zu", "den", "das", "mit", "ist", "nicht"],
    "fr": ["le", "la", "les", "des", "et", "un", "une", "du", "que", "est"],
    "es": ["el", "los", "las", "y", "en", "una", "por", "con", "para", "no"],
}

# Measure, smallest and largest value a kept text may have; None leaves a side open.
RULES = [
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.5),
    ("stop_word_ratio", 0.01, None),
    ("dup_line_ratio", None, 0.5),
]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def _window_hashes(words: Column) -> Column:
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def _positions_by_hash(hashes: Column) -> Column:
    """Windows sorted by hash, only for texts in which a window repeats."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed)


def _repeated_starts(placed: Column) -> Column:
    def repeats(i: Column) -> Column:
        own = F.get(placed, i)["hash"]
        return F.coalesce(own == F.get(placed, i - 1)["hash"], F.lit(False)) | F.coalesce(own == F.get(placed, i + 1)["hash"], F.lit(False))

    starts = F.transform(F.filter(F.sequence(F.lit(0), F.size(placed) - 1), repeats), lambda i: F.get(placed, i)["at"])
    return F.when(placed.isNotNull(), F.sort_array(starts))


def _covered_words(starts: Column) -> Column:
    """Words inside the windows that begin at the sorted ``starts``; overlaps count once."""
    nothing = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    total = F.aggregate(
        starts, nothing, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).cast("long").alias("n")), lambda a: a["n"]
    )
    return F.coalesce(total, F.lit(0).cast("long"))


def compile_rules(rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> Column:
    """One condition that holds for rows whose measures lie within all thresholds; a null measure does."""
    sides = [F.col(name) >= low for name, low, _ in rules if low is not None]
    sides += [F.col(name) <= high for name, _, high in rules if high is not None]
    return reduce(lambda a, b: a & F.coalesce(b, F.lit(True)), sides, F.lit(True))


def judge_quality(
    docs: DataFrame, rules=RULES, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", stop_words: dict[str, list[str]] = STOP_WORDS
) -> DataFrame:
    """One row per document: its counts, its ratios and whether the rules keep it.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    the words inside repeated three-word windows; ``kept`` also needs every rule
    of ``rules``.  A null or empty text has no words, so it fails.  Stop words of all
    languages count; in a language that ``stop_words`` lacks, the ratio is null and no
    rule applies to it.  Without a language, or without that column, it is judged.
    Each text is judged by itself, repeated rows too: no shuffle, and other columns of
    ``docs`` are not read.
    """
    lang = F.col(lang_column) if lang_column in docs.columns else F.lit(None).cast("string")
    text = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), (lang.isNull() | lang.isin(*stop_words)).alias("has_list"))
    frequent = sorted({word for words in stop_words.values() for word in words})
    split = text.withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = split.select(
        "id", "has_list",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(frequent))).alias("n_stop_words"),
        _window_hashes(F.col("words")).alias("windows"),
    )
    placed = counted.withColumn("n_lines", F.size("lines")).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    placed = placed.withColumn("placed", _positions_by_hash(F.col("windows"))).drop("windows", "lines")
    words = F.greatest("n_words", F.lit(1))
    measured = (
        placed.withColumn("starts", _repeated_starts(F.col("placed"))).withColumn("n_repeat_words", _covered_words(F.col("starts")))
        .withColumns({
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "stop_word_ratio": F.when(F.col("has_list"), F.col("n_stop_words") / words),
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        })
    )
    return measured.select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & compile_rules(rules)).alias("kept"), *[name for name, _, _ in RULES],
    )


def document_quality(spark, tables: str) -> DataFrame:
    """Every document with its counts and the verdict of the quality rules."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet")).withColumnRenamed("id", "doc_id")
