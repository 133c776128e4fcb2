"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings, filters of several widths slide over them, and
the strongest answer of each filter in a text feeds a logistic unit.  Training
runs in numpy on a bounded sample of labelled texts; thresholds are calibrated
for each language on all other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import textbytes as tb
from sparkintake.llm.language_id import in_fold

BUCKET_BITS = 20
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
SAMPLE_ROWS = 8000
LEAST_TEXTS = 4
LEAST_TOXIC = 20
BINS = 1000
EPOCHS = 12
BATCH = 64


@dataclass
class ToxicityModel:
    """Embeddings of the buckets seen often enough; row 0 stands for all others."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]  # one (width, SIZE, FILTERS) array for each width
    shifts: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5
    drawn: int = 0  # texts whose draw is below this number served for training


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every run of letters and the first run of each text."""
    starts, ends = tb.runs(tb.byte_classes(data) == tb.LETTER, offsets)
    hashes = tb.span_hashes(tb.prefix_hashes(tb.LOWER[data]), starts, ends)
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), tb.row_bounds(starts, offsets)


def _padded(rows: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with empty places between texts, so that no filter spans two."""
    gap = max(WIDTHS)
    starts = firsts[:-1] + gap * np.arange(len(firsts) - 1)
    out = np.zeros(len(rows) + gap * (len(firsts) - 1), rows.dtype)
    out[tb.ragged(starts, np.diff(firsts))] = rows
    return out, starts


def _answers(model: ToxicityModel, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Strongest answer of each filter in each text, and all answers by width."""
    vectors = model.embeddings[np.append(words, np.zeros(max(WIDTHS), words.dtype))]
    every = []
    for weights in model.filters:
        every.append(sum(vectors[k : k + len(words)] @ weights[k] for k in range(len(weights))))
    pooled = np.concatenate([np.maximum.reduceat(a, starts) for a in every], axis=1)
    return np.maximum(pooled + model.shifts, 0), every


def score_words(model: ToxicityModel, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Chance that each text is toxic; a text without words gets the base rate of quiet texts."""
    if len(firsts) == 1:
        return np.empty(0)
    pooled, _ = _answers(model, *_padded(model.rows[buckets], firsts))
    return 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30)))


def train(buckets: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> ToxicityModel:
    """Fit the classifier with Adam; embeddings start at the log odds of their words."""
    random = np.random.default_rng(seed)
    seen, toxic = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    for words, label in zip(buckets, labels):
        own = np.unique(words)
        seen[own] += 1
        toxic[own] += label
    often = np.flatnonzero(seen >= LEAST_TEXTS)
    rows = np.zeros(1 << BUCKET_BITS, np.int32)
    rows[often] = np.arange(1, len(often) + 1)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    odds = (toxic[often] + 4 * rate) / (seen[often] - toxic[often] + 4 * (1 - rate)) * (1 - rate) / rate
    embeddings = np.zeros((len(often) + 1, SIZE), np.float32)
    embeddings[1:] = random.normal(0, 0.05, (len(often), SIZE))
    embeddings[1:, 0] += np.log(odds) / 4
    filters = [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 0.5
    count = FILTERS * len(WIDTHS)
    model = ToxicityModel(rows, embeddings, filters, np.full(count, -0.2, np.float32), np.full(count, 0.2, np.float32), float(np.log(rate / (1 - rate))))
    model.bias = np.array([model.bias], np.float32)
    parameters = [model.embeddings, *model.filters, model.shifts, model.output, model.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    texts, step = [rows[b] for b in buckets], 0
    for epoch in range(epochs):
        for chosen in np.array_split(random.permutation(len(texts)), max(1, len(texts) // BATCH)):
            firsts = np.append(0, np.cumsum([len(texts[i]) for i in chosen]))
            words, starts = _padded(np.concatenate([texts[i] for i in chosen]), firsts)
            pooled, every = _answers(model, words, starts)
            error = 1 / (1 + np.exp(-np.clip(pooled @ model.output + model.bias, -30, 30))) - labels[chosen]
            error = (error / len(chosen)).astype(np.float32)
            back = error[:, None] * model.output * (pooled > 0)
            slopes = [np.zeros_like(p) for p in parameters]
            ends = np.append(starts[1:], len(words))
            for f, weights in enumerate(model.filters):
                best = np.array([every[f][a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
                own = back[:, f * FILTERS : (f + 1) * FILTERS]
                for k in range(len(weights)):
                    at = np.where(best + k < len(words), words[np.minimum(best + k, len(words) - 1)], 0)
                    slopes[1 + f][k] = np.einsum("tfs,tf->sf", model.embeddings[at], own)
                    np.add.at(slopes[0], at, own[:, :, None] * weights[k].T[None])
            slopes[0][0] = 0
            slopes[-3], slopes[-2], slopes[-1] = back.sum(axis=0), pooled.T @ error + 1e-4 * model.output, error.sum(keepdims=True)
            step += 1
            rate_now = 0.01 * (1 - epoch / epochs) + 0.001
            for value, slope, (mean, square) in zip(parameters, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate_now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7)
    return model


def _best_threshold(texts: np.ndarray, toxic: np.ndarray) -> float:
    """The score from which on calling a text toxic gives the best F1 measure.

    Takes the number of texts, and of toxic ones, in each of ``BINS`` equal ranges of scores.
    """
    called, hits = np.cumsum(texts[::-1])[::-1], np.cumsum(toxic[::-1])[::-1]
    best = np.flatnonzero((texts > 0) & (toxic > 0))
    best = int(best[(2 * hits[best] / (called[best] + toxic.sum())).argmax()])
    below = np.flatnonzero(texts[:best])
    return float((best + (below[-1] + 1 if len(below) else 0)) / 2 / BINS)


def _draw() -> Column:
    """A number below a million for each ``id``."""
    return F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000))


def _hashed(stream):
    for part, data, offsets in tb.batches(stream):
        buckets, firsts = word_buckets(data, offsets)
        lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(buckets))
        yield pa.RecordBatch.from_arrays([lists, part.column("toxic")], ["words", "toxic"])


def fit_toxicity(texts: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn from four fifths of about ``sample_rows`` rows of ``texts(id, text, toxic)``.

    Rows without a label are left out; without any others there is no model, and no
    text counts as toxic.  ``set_thresholds`` uses the other texts.
    """
    known = texts.where("toxic is not null")
    total = known.count()
    if not total:
        return None
    for drawn in (int(800_000 * min(1.0, sample_rows / total)), 1_000_000):  # all, if a tiny table has no text in the sample
        chosen = known.where(_draw() < drawn).select("text", F.col("toxic").cast("int").alias("toxic"))
        rows = chosen.mapInArrow(_hashed, "words array<int>, toxic int").toArrow()
        if len(rows):
            break
    model = train([np.asarray(w.values) for w in rows["words"]], rows["toxic"].to_numpy().astype(np.float32))
    model.drawn = drawn
    return model


def set_thresholds(model: ToxicityModel | None, texts: DataFrame) -> None:
    """Calibrate ``model`` on all labelled rows of ``texts(id, text, lang, toxic)`` that it was not trained on.

    Each language with at least ``LEAST_TOXIC`` toxic texts there gets a threshold;
    one more, from all texts, serves the others.
    """
    if model is None:
        return

    def run(stream):
        for part, data, offsets in tb.batches(stream):
            scores = score_words(model, *word_buckets(data, offsets))
            bins = np.minimum(scores * BINS, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("toxic"), pa.array(bins)], ["lang", "toxic", "bin"])

    rest = texts.where(F.col("toxic").isNotNull() & (_draw() >= model.drawn)).select("text", "lang", F.col("toxic").cast("int").alias("toxic"))
    table = rest.mapInArrow(run, "lang string, toxic int, bin int").groupBy("lang", "bin").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    languages, (bins, counts, toxic) = np.array(table["lang"].to_pylist(), dtype=object), (table[c].to_numpy() for c in ("bin", "n", "toxic"))

    def best(own):
        return _best_threshold(*(np.bincount(bins[own], weights=x[own], minlength=BINS) for x in (counts, toxic)))

    if toxic.sum():
        model.threshold = best(np.ones(len(bins), bool))
    for language in {x for x in languages if x is not None}:
        own = languages == language
        if toxic[own].sum() >= LEAST_TOXIC:
            model.thresholds[language] = best(own)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` of every text, from 0 to 1; only the text is read.

    Null, empty and wordless texts get the model's answer to silence, a low score.
    Without a model all scores are 0.
    """

    def run(stream):
        for part, data, offsets in tb.batches(stream):
            scores = score_words(model, *word_buckets(data, offsets))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores.astype(np.float64))], ["id", "score"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.select("id", F.lit(0.0).alias("score")) if model is None else texts.mapInArrow(run, "id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``docs`` without the texts that reach the threshold of their language.

    Rows pass through whole, with all their columns and without a shuffle.
    Languages that are null or have no threshold of their own use the common one.
    """

    def run(stream):
        for part, data, offsets in tb.batches(stream, text_column):
            scores = score_words(model, *word_buckets(data, offsets))
            limits = np.array([model.thresholds.get(name, model.threshold) for name in part.column(language_column).to_pylist()])
            yield part.filter(pa.array(scores < limits))

    return docs if model is None else docs.mapInArrow(run, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a toxicity label, as ``id, text, lang, toxic``."""
    known = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    return docs.select(F.col("doc_id").alias("id"), "text", "lang").join(known, "id")


def document_toxicity(spark, tables: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(labelled_texts(docs.where(~in_fold("doc_id", 4, 2)), labels))
    scored = score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
