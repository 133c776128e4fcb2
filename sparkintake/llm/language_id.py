"""Language labels for spans of mixed-language text.

The script of a word narrows the languages it may belong to, letter trigrams
score it for each of them, and a Viterbi pass with a penalty for every switch
turns the scores into spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import textbytes as tb

# First code point of consecutive blocks and the script that begins there.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x1000, "Other"), (0x1100, "Hangul"),
    (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"),
    (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD800, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 3000
SWITCH_PENALTY = 12.0
LEAST_SCRIPT_SHARE = 0.01


SPANS = "array<struct<lang:string,start:long,end:long>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of each trigram bucket, by language
    scripts: np.ndarray  # whether a language is written in each script


def _words(data: np.ndarray, offsets: np.ndarray):
    """Runs of letters, the script of each, and the trigram bucket around every byte."""
    letters = tb.byte_classes(data) == tb.LETTER
    starts, ends = tb.runs(letters, offsets)
    padded = np.zeros(len(data) + 2, np.uint32)
    padded[1:-1] = np.where(letters, tb.LOWER[data], 32)
    code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    buckets = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    scripts = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, tb.characters(data, starts)[0], side="right") - 1]
    return letters, starts, ends, scripts, buckets


def _count_language(rows: pd.DataFrame) -> pd.DataFrame:
    """Trigram and script counts of the sampled texts of one language."""
    counts, scripts = np.zeros(BUCKETS), np.zeros(len(SCRIPT_NAMES))
    data, offsets = tb.text_bytes(pa.array(rows["text"], pa.string()))
    for first, last in tb.slices(offsets):
        low = offsets[first]
        letters, starts, ends, kinds, buckets = _words(data[low : offsets[last]], offsets[first : last + 1] - low)
        counts += np.bincount(buckets[letters], minlength=BUCKETS)
        scripts += np.bincount(kinds, weights=ends - starts, minlength=len(SCRIPT_NAMES))
    return pd.DataFrame({"lang": rows["lang"].iloc[:1], "counts": [counts.tobytes()], "scripts": [scripts.tobytes()]})


def fit_languages(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language of ``docs(id, text, lang)`` from about ``rows_per_language`` of its texts.

    Rows without a text or a language teach nothing; without any others the model knows
    no language.  The sample is drawn by a hash of the id, so it is the same in every run.
    """
    known = docs.where("text is not null and lang is not null")
    shares = {r["lang"]: rows_per_language / r["count"] for r in known.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], np.empty((BUCKETS, 0), np.float32), np.empty((len(SCRIPT_NAMES), 0), bool))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for lang, part in shares.items():
        share = F.when(F.col("lang") == lang, F.lit(part)).otherwise(share)
    counted = known.where(chance < share).groupBy("lang").applyInPandas(_count_language, "lang string, counts binary, scripts binary")
    rows = sorted(counted.collect(), key=lambda r: r["lang"])
    counts = np.array([np.frombuffer(r["counts"]) for r in rows]) + 0.5
    scripts = np.array([np.frombuffer(r["scripts"]) for r in rows])
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    used = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel([r["lang"] for r in rows], np.ascontiguousarray(weights), used.T)


def word_scores(model: LanguageModel, starts, ends, scripts, buckets) -> np.ndarray:
    """Log probability of each word in each language; languages of other scripts are ruled out."""
    scores = np.empty((len(starts), len(model.languages)), np.float32)
    for language in range(len(model.languages)):
        sums = np.append(0, np.cumsum(model.weights[buckets, language], dtype=np.float64))
        scores[:, language] = sums[ends] - sums[starts]
    possible = model.scripts[scripts]
    return np.where(possible | ~possible.any(axis=1, keepdims=True), scores, np.float32(-1e4))


def best_path(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word when each change of label costs ``penalty``.

    ``firsts`` bounds the words of each text.  All texts advance together, one
    word a step.
    """
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = firsts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
    total = np.zeros((len(sizes), scores.shape[1]))
    stays = np.ones(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for step, count in enumerate(active):
        at, before = heads[:count] + step, total[:count]
        switched = before.max(axis=1, keepdims=True) - penalty
        source[at] = before.argmax(axis=1)
        stays[at] = before >= switched
        total[:count] = scores[at] + np.maximum(before, switched)
    labels = np.zeros(len(scores), np.int16)
    current = total.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        at = heads[:count] + step
        labels[at] = current[:count]
        current[:count] = np.where(stays[at, current[:count]], current[:count], source[at])
    return labels


def label_spans(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its main language, that language's share, and its spans.

    ``spans`` holds language, first byte and end byte of each stretch in one
    language.  ``lang_pred`` has the most letters, and ``score`` is its share of
    them; ties go to the first language in order.  A text that is null or has no
    letter gets ``und``, 0 and no spans, as does every text where the model knows no
    language.  Nothing but the text is read; an empty table gives no rows.
    """
    names = np.array(model.languages)

    def run(stream):
        for part, data, offsets in tb.batches(stream, limit=8 << 20):
            _, starts, ends, scripts, buckets = _words(data, offsets)
            firsts = tb.row_bounds(starts, offsets)
            labels = best_path(word_scores(model, starts, ends, scripts, buckets), firsts, penalty)
            rows = np.repeat(np.arange(len(part)), np.diff(firsts))
            letters = np.bincount(rows * len(names) + labels, weights=ends - starts, minlength=len(part) * len(names)).reshape(len(part), -1)
            begins = np.ones(len(labels), bool)
            begins[1:] = (labels[1:] != labels[:-1]) | (rows[1:] != rows[:-1])
            begins = np.flatnonzero(begins)
            last = np.append(begins[1:], len(labels))[: len(begins)] - 1
            base = offsets[rows[begins]]
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[begins]], pa.string()), pa.array(starts[begins] - base, pa.int64()), pa.array(ends[last] - base, pa.int64())],
                ["lang", "start", "end"],
            )
            sums = letters.sum(axis=1)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(np.where(sums > 0, names[letters.argmax(axis=1)], "und"), pa.string()),
                pa.array(letters.max(axis=1) / np.maximum(sums, 1)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, firsts), pa.int32()), spans),
            ], ["id", "lang_pred", "score", "spans"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    if not model.languages:
        return texts.select("id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))
    return texts.mapInArrow(run, f"id long, lang_pred string, score double, spans {SPANS}")


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` parts, dealt by the CRC-32 of its text; a null id into none."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_languages(docs.where(~in_fold("doc_id", 5, 0)).select(F.col("doc_id").alias("id"), "text", "lang"))
    labelled = label_spans(docs, model).withColumnRenamed("id", "doc_id")
    return labelled.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", "spans")
