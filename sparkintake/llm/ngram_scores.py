"""Language-model scores of texts from a log-frequency Bloom filter.

Word counts are exact: blocks of documents send their distinct words to owners
and get corpus counts back.  Counts of word pairs are quantised to powers of two
and kept in a Bloom filter that holds a pair once for every level it reaches, so
a few membership probes read a count back.  The filter is written as a table while
learning and grows with the corpus.  For scoring it is broadcast; one that is too
large for that is probed part by part, for the pairs that the blocks sent there.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import textbytes as tb
from sparkintake.llm.exact_dedup import golomb_decode, golomb_encode
from sparkintake.llm.language_id import in_fold
from sparkintake.llm.shared import keep

END = np.uint64(0x5EED0FE17D000001)  # the token after every text's last word
BLOCK_BYTES = 4 << 20
WORDS_PER_OWNER = 2_000_000
FILTER_BYTES = 32 << 20  # largest filter that is broadcast
BITS_PER_ENTRY = 14
PROBES = 6
PAIR_WEIGHT = 0.1

BLOCK = "block long, ids array<long>, sizes binary, learn binary, tokens binary, words binary, counts binary, n_words long, n_tokens long"


def _blocks(stream):
    """Documents as indices into the sorted distinct word hashes of their block."""
    base, made = TaskContext.get().partitionId() << 32, 0
    for part, data, offsets in tb.batches(stream, limit=BLOCK_BYTES):
        starts, _, hashes = tb.words(data, offsets)
        found = np.diff(tb.row_bounds(starts, offsets))
        rows = np.arange(len(part))
        tokens = np.full(len(hashes) + len(rows), END)
        tokens[np.arange(len(hashes)) + np.repeat(rows, found)] = hashes
        words, local = np.unique(tokens, return_inverse=True)
        learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(local[np.repeat(learn, found + 1)], minlength=len(words))
        yield pa.RecordBatch.from_pydict({
            "block": [base + made], "ids": [part.column("id").to_pylist()], "sizes": [(found + 1).astype(np.uint32).tobytes()],
            "learn": [learn.tobytes()], "tokens": [local.astype(np.uint32).tobytes()], "words": [words.tobytes()],
            "counts": [counts.astype(np.uint32).tobytes()], "n_words": [len(words)], "n_tokens": [len(tokens)],
        })
        made += 1


def _word_messages(owner_bits: int):
    """The words and counts of each block, cut by the owners of their hash ranges."""

    def run(stream):
        for batch in stream:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.uint32)
                owners = (words >> np.uint64(63 - owner_bits)) >> np.uint64(1)
                bounds = np.searchsorted(owners, np.arange((1 << owner_bits) + 1, dtype=np.uint64))
                filled = np.flatnonzero(np.diff(bounds))
                yield pa.RecordBatch.from_pydict({
                    "owner": pa.array(filled, pa.int64()), "block": pa.array([row["block"]] * len(filled), pa.int64()),
                    "words": [words[bounds[o] : bounds[o + 1]].tobytes() for o in filled],
                    "counts": [counts[bounds[o] : bounds[o + 1]].tobytes() for o in filled],
                })

    return run


def _corpus_counts(messages: pd.DataFrame) -> pd.DataFrame:
    """Answer each block with the corpus counts of its words; one row more has the owner's totals."""
    sent = [np.frombuffer(w, np.uint64) for w in messages["words"]]
    values, entry = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.bincount(entry, weights=np.concatenate([np.frombuffer(c, np.uint32) for c in messages["counts"]]), minlength=len(values)).astype(np.int64)
    answers = np.split(counts[entry], np.cumsum([len(s) for s in sent])[:-1])
    return pd.DataFrame({
        "block": [*messages["block"], -1], "owner": [*messages["owner"], messages["owner"].iloc[0]],
        "counts": [*(a.tobytes() for a in answers), np.array([counts.sum(), (counts > 0).sum()]).tobytes()],
    })


def _pairs(tokens: np.ndarray, width: int) -> np.ndarray:
    """A hash of ``width`` bits for each token with the one before it."""
    before = np.append(END, tokens[:-1])
    return tb.mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens) >> np.uint64(64 - width)


def _by_owner(pairs: np.ndarray, width: int, owner_bits: int):
    """Each owner of some sorted pairs, the slice that it owns, and its least possible pair."""
    bounds = np.searchsorted(pairs >> np.uint64(width - owner_bits), np.arange((1 << owner_bits) + 1, dtype=np.uint64))
    for owner in np.flatnonzero(np.diff(bounds)):
        yield int(owner), slice(bounds[owner], bounds[owner + 1]), np.uint64(int(owner) << (width - owner_bits))


def _tokens(row: dict) -> np.ndarray:
    return np.frombuffer(row["words"], np.uint64)[np.frombuffer(row["tokens"], np.uint32)]


def _pair_messages(width: int, owner_bits: int):
    """The distinct word pairs of each block, compressed and cut by owner.

    ``seen`` has a bit for each pair, set where the block's learning texts have it; ``other``
    has the places and counts of those that occur there more than once.
    """

    def run(stream):
        for batch in stream:
            for row in batch.to_pylist():
                learn = np.repeat(np.frombuffer(row["learn"], bool), np.frombuffer(row["sizes"], np.uint32))
                marked = np.sort(_pairs(_tokens(row), width) << np.uint64(1) | learn)  # the last bit tells whether it is learned
                firsts = np.flatnonzero(np.append(True, np.diff(marked >> np.uint64(1)) != 0))
                pairs, counts = marked[firsts] >> np.uint64(1), np.add.reduceat(marked & np.uint64(1), firsts)
                for owner, part, low in _by_owner(pairs, width, owner_bits):
                    other = np.flatnonzero(counts[part] > 1)
                    yield pa.RecordBatch.from_pydict({
                        "owner": pa.array([owner], pa.int64()), "block": pa.array([row["block"]], pa.int64()), "n": pa.array([part.stop - part.start], pa.int64()),
                        "code": [golomb_encode(pairs[part] - low, 1 << (width - owner_bits))],
                        "seen": [np.packbits(counts[part] > 0).tobytes()],
                        "other": [np.stack([other, counts[part][other]]).astype(np.uint32).tobytes()],
                    })

    return run


def _places(pairs: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    return (tb.mix(pairs + np.uint64((level << 8 | probe) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(bits)).astype(np.int64)


class PairFilter:
    """Quantised counts of word pairs, read back by membership probes.

    Every pair is entered once for each power of two its count reaches.  The size
    follows the number of entries, so the rate of false positives does not depend on it.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        bits, self.levels = np.zeros((BITS_PER_ENTRY * int(np.frexp(counts)[1].sum()) // 8 + 8) * 8, bool), 0
        while len(pairs):
            for probe in range(PROBES):
                bits[_places(pairs, self.levels, probe, len(bits))] = True
            self.levels += 1
            more = counts >= 1 << self.levels
            pairs, counts = pairs[more], counts[more]
        self.bits = np.packbits(bits)

    @classmethod
    def load(cls, bits: bytes, levels: int) -> PairFilter:
        """The filter whose ``bits`` and ``levels`` were written to a table."""
        stored = cls(np.empty(0, np.uint64), np.empty(0, np.int64))
        stored.bits, stored.levels = np.frombuffer(bits, np.uint8), levels
        return stored

    def reached(self, pairs: np.ndarray) -> np.ndarray:
        """How many powers of two, from 1 on, each pair's count reaches.

        Never less than that; more with the filter's rate of false positives.
        """
        found, left = np.zeros(len(pairs), np.uint8), np.arange(len(pairs))
        for level in range(self.levels):
            for probe in range(PROBES):
                at = _places(pairs[left], level, probe, 8 * len(self.bits))
                left = left[self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1]
            found[left] = level + 1
        return found


def _filter_part(messages: pd.DataFrame) -> pd.DataFrame:
    """Enter the learned pairs of one owner into its part of the filter; what the blocks sent stays beside it."""
    counted = []
    for n, seen, other in zip(messages["n"], messages["seen"], messages["other"]):
        counts = np.unpackbits(np.frombuffer(seen, np.uint8), count=n).astype(np.int64)
        at, values = np.frombuffer(other, np.uint32).reshape(2, -1)
        counts[at] = values
        counted.append(counts)
    pairs, entry = np.unique(np.concatenate([golomb_decode(c, n) for c, n in zip(messages["code"], messages["n"])]), return_inverse=True)
    counts = np.bincount(entry, weights=np.concatenate(counted)).astype(np.int64)
    part = PairFilter(pairs[counts > 0], counts[counts > 0])
    return pd.DataFrame({
        "owner": messages["owner"].iloc[:1], "levels": part.levels, "bits": [part.bits.tobytes()],
        "blocks": [messages["block"].tolist()], "sizes": [messages["n"].tolist()], "codes": [messages["code"].tolist()],
    })


def _probe_broadcast(width: int, owner_bits: int, parts):
    """Look up the distinct pairs of each block in the broadcast filter."""

    def run(stream):
        for batch in stream:
            for row in batch.to_pylist():
                pairs = np.unique(_pairs(_tokens(row), width))
                reached = np.zeros(len(pairs), np.uint8)
                for owner, part, low in _by_owner(pairs, width, owner_bits):
                    if owner in parts.value:
                        reached[part] = parts.value[owner].reached(pairs[part] - low)
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]]), pa.array([0]), pa.array([reached.tobytes()])], ["block", "owner", "counts"])

    return run


def _probe_parts(stream):
    """Look up the pairs that the blocks sent to each owner in its part of the filter."""
    for batch in stream:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            known = PairFilter.load(row["bits"], row["levels"])
            for block, n, code in zip(row["blocks"], row["sizes"], row["codes"]):
                reached = known.reached(golomb_decode(code, n)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([row["owner"]]), pa.array([reached])], ["block", "owner", "counts"])


def _pair_levels(blocks: DataFrame, tokens: int) -> tuple[DataFrame, int]:
    """Learn the filter, then read back what each block's pairs reach; also the width of their hashes."""
    width, owner_bits = min(60, ceil(log2(tokens + 2)) + 10), ceil(log2(tokens / WORDS_PER_OWNER + 1))
    rows = blocks.select("block", "words", "tokens", "learn", "sizes")
    sent = rows.mapInArrow(_pair_messages(width, owner_bits), "owner long, block long, n long, code binary, seen binary, other binary")
    part = "owner long, levels long, bits binary, blocks array<long>, sizes array<long>, codes array<binary>"
    filters = keep(sent.groupBy("owner").applyInPandas(_filter_part, part), "pair-filter")
    answer = "block long, owner long, counts binary"
    if (filters.agg(F.sum(F.octet_length("bits").cast("long"))).first()[0] or 0) <= FILTER_BYTES:
        parts = blocks.sparkSession.sparkContext.broadcast({r["owner"]: PairFilter.load(r["bits"], r["levels"]) for r in filters.select("owner", "levels", "bits").collect()})
        return rows.mapInArrow(_probe_broadcast(width, owner_bits, parts), answer), width
    return filters.mapInArrow(_probe_parts, answer), width


def score_texts(docs: DataFrame, weight: float = PAIR_WEIGHT) -> DataFrame:
    """Log10 probabilities of all texts of ``docs(id, text, learn)`` under what the learning ones teach.

    Words lie between white space, with A-Z lower-cased; an end token follows the
    last.  ``base_score`` uses add-one smoothed word counts; ``score`` mixes them
    with the pair counts, ``weight`` being the share of the latter.  Null texts
    count as empty and consist of the end token; without a learning text every
    token is unknown.  ``n_known`` counts tokens seen while learning.
    """
    texts = docs.select(F.col("id").cast("long").alias("id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    blocks = keep(texts.mapInArrow(_blocks, BLOCK), "token-blocks")
    distinct, tokens = (x or 0 for x in blocks.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    owner_bits = ceil(log2(distinct / WORDS_PER_OWNER + 1))
    messages = blocks.select("block", "words", "counts").mapInArrow(_word_messages(owner_bits), "owner long, block long, words binary, counts binary")
    answers = keep(messages.groupBy("owner").applyInPandas(_corpus_counts, "block long, owner long, counts binary"), "word-counts")

    def both(stream):
        yield pd.DataFrame({"total": [sum((np.frombuffer(c, np.int64) for rows in stream for c in rows["counts"]), np.zeros(2, np.int64)).tobytes()]})

    parts = answers.where("block = -1").select("counts").mapInPandas(both, "total binary").collect()
    known, vocabulary = (int(x) for x in sum((np.frombuffer(r["total"], np.int64) for r in parts), np.zeros(2, np.int64)))
    pairs, width = _pair_levels(blocks, tokens)

    def run(stream):
        for batch in stream:
            for row in batch.to_pylist():
                told = sorted(row["answers"], key=lambda a: a["owner"])
                counts = np.concatenate([np.frombuffer(a["counts"], np.int64) for a in told if not a["of_pairs"]])
                reached = np.concatenate([np.frombuffer(a["counts"], np.uint8) for a in told if a["of_pairs"]]).astype(np.int64)
                local, sizes = np.frombuffer(row["tokens"], np.uint32), np.frombuffer(row["sizes"], np.uint32).astype(np.int64)
                words = np.frombuffer(row["words"], np.uint64)
                firsts, own = np.cumsum(sizes) - sizes, counts[local]
                chance = (own + 1) / (known + vocabulary + 1)
                ends = counts[np.searchsorted(words, END)]
                before = np.maximum(np.append(ends, own[:-1]), 1)
                joint = (1 << reached >> 1)[np.unique(_pairs(words[local], width), return_inverse=True)[1]]
                mixed = weight * np.minimum(joint / before, 1) + (1 - weight) * chance
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(sizes), pa.array(np.add.reduceat((own > 0).astype(np.int64), firsts)),
                    pa.array(np.full(len(sizes), known)), pa.array(np.add.reduceat(np.log10(chance), firsts)), pa.array(np.add.reduceat(np.log10(mixed), firsts)),
                ], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    told = answers.where("block >= 0").withColumn("of_pairs", F.lit(False)).union(pairs.withColumn("of_pairs", F.lit(True)))
    answered = told.groupBy("block").agg(F.collect_list(F.struct("owner", "counts", "of_pairs")).alias("answers"))
    joined = blocks.select("block", "ids", "sizes", "tokens", "words").join(answered, "block").drop("block")
    return joined.mapInArrow(run, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark, tables: str) -> DataFrame:
    """Every document's score under a model of six sevenths of the documents."""
    docs, held_out = spark.read.parquet(f"{tables}/documents.parquet"), in_fold("doc_id", 7, 2)
    scored = score_texts(docs.select(F.col("doc_id").alias("id"), "text", (~held_out).alias("learn"))).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
