"""Token sequences of one length, filled with texts that share words.

Whole windows are cut off every document.  The tails that remain are dealt into
shards of similar texts.  Each shard has an inverted index with BM25 weights: a
tail that opens a window asks it for the best unused neighbours, and they fill
the window in that order.  The last one is cut to fit, and its rest opens the
next window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zlib import crc32

from sparkintake.llm import textbytes as tb
from sparkintake.llm.bpe import TEXT_BYTES, tokenizer_model, Transducer
from sparkintake.llm.shared import keep

WINDOW = 2048
END_ID = 1
TERMS = 1 << 16
TAILS_PER_PARTITION = 8192
SHARD = 12288  # so that a partition somewhat larger than planned is still one shard
FREQUENT = 8
SORTED_FIRST = 32
K1, B = 1.2, 0.75
PIECE = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class LibraryEncoder(Transducer):
    """The same tokenizer with single units encoded by a compiled library."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self.library = tiktoken.Encoding("units", pat_str="(?s:.+)", mergeable_ranks=self.ids, special_tokens={})

    def encode_unit(self, unit: bytes) -> list[int]:
        return self.library.encode_ordinary(unit.decode())


@lru_cache(2)
def _encoder(model: bytes) -> LibraryEncoder:
    return LibraryEncoder(model)


def _cut_windows(model: bytes, window: int):
    """Check sums of each document's whole windows, and the ids and terms of its tail."""

    def run(stream):
        coder = _encoder(model)
        for part, data, offsets in tb.batches(stream, limit=TEXT_BYTES):
            ids, firsts, units, unit_firsts = coder.encode_with_units(data, offsets)
            rows = np.repeat(np.arange(len(part)), np.diff(unit_firsts))
            found, counts = np.unique(rows * TERMS + (units >> np.uint64(48)).astype(np.int64), return_counts=True)
            terms, counts = (found % TERMS).astype(np.uint16), np.minimum(counts, 255).astype(np.uint8)
            term_firsts = np.searchsorted(found, np.arange(len(part) + 1) * TERMS)
            sums, tails, totals, near = [], [], [], []
            for row in range(len(part)):
                own = np.append(ids[firsts[row] : firsts[row + 1]], np.uint32(END_ID)).astype("<u4")
                whole = len(own) // window * window
                sums.append([crc32(own[i : i + window].tobytes()) for i in range(0, whole, window)])
                tails.append(own[whole:].astype(np.uint16 if len(coder.texts) <= 1 << 16 else np.uint32).tobytes())
                totals.append(len(own))
                mine = terms[term_firsts[row] : term_firsts[row + 1]]
                near.append(int(tb.mix(mine.astype(np.uint64)).min(initial=np.uint64(2**64 - 1)) >> np.uint64(1)))
            bounds = list(zip(term_firsts[:-1], term_firsts[1:]))
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(totals, pa.int64()), pa.array(sums, pa.list_(pa.int64())), pa.array(tails, pa.binary()), pa.array(near, pa.int64()),
                pa.array([terms[a:b].tobytes() for a, b in bounds], pa.binary()), pa.array([counts[a:b].tobytes() for a, b in bounds], pa.binary()),
            ], ["id", "doc_tokens", "windows", "tail", "near", "terms", "counts"])

    return run


def _texts_by_term(stream):
    """How many texts of a partition have each term."""
    total = np.zeros(TERMS, np.int64)
    for batch in stream:
        total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint16), minlength=TERMS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])


class Neighbours:
    """Inverted index of one shard; texts leave it once they are used."""

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], weights: np.ndarray, mean_terms: float):
        sizes = np.array([len(t) for t in terms])
        flat, tf = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.float32)
        texts = np.repeat(np.arange(len(terms)), sizes)
        length = np.bincount(texts, weights=tf, minlength=len(terms))
        scores = weights[flat] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[texts] / mean_terms))
        order = np.argsort(flat.astype(np.uint16), kind="stable")
        self.texts, self.scores = texts[order], scores[order]
        self.bounds = np.searchsorted(flat[order], np.arange(TERMS + 1))
        self.queries = terms
        self.unused, self.members = np.ones(len(terms), bool), np.arange(len(terms))
        # Terms that many texts have: a row of scores for all texts adds up faster than a list of places.
        listed = np.diff(self.bounds)
        frequent = np.flatnonzero(listed * FREQUENT > len(terms))
        self.row = np.full(TERMS, -1)
        self.row[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), len(terms)), np.float32)
        at = tb.ragged(self.bounds[frequent], listed[frequent])
        self.table[np.repeat(np.arange(len(frequent)), listed[frequent]), self.texts[at]] = self.scores[at]

    def _forget_used(self) -> None:
        """Take used texts out of the index once they are half of it."""
        left = self.unused[self.members]
        if 2 * np.count_nonzero(left) > len(left):
            return
        kept = left[self.texts]
        self.bounds = np.append(0, np.cumsum(kept))[self.bounds]
        self.texts, self.scores = (np.cumsum(left) - 1)[self.texts[kept]], self.scores[kept]
        self.table, self.members = self.table[:, left], self.members[left]

    def ranked(self, text: int) -> Iterator[int]:
        """Unused texts that share a term with ``text``, best first; ties by position."""
        self._forget_used()
        members, terms = self.members, self.queries[text].astype(np.int64)
        rows, rare = self.row[terms], terms[self.row[terms] < 0]
        at = tb.ragged(self.bounds[rare], self.bounds[rare + 1] - self.bounds[rare])
        total = np.bincount(self.texts[at], weights=self.scores[at], minlength=len(members)).astype(np.float32)
        for row in rows[rows >= 0]:
            total += self.table[row]
        total *= self.unused[members]
        # The first ones usually fill the window, so the others are sorted only when asked for.
        least = np.partition(total, -SORTED_FIRST)[-SORTED_FIRST] if len(total) > SORTED_FIRST else 0
        for found in (np.flatnonzero((total >= least) & (total > 0)), np.flatnonzero((total < least) & (total > 0))):
            yield from members[found[np.argsort(-total[found], kind="stable")]].tolist()


def _pack(window: int, id_type: str, weights, mean_terms: float):
    """Fill windows with the tails of a partition, shard by shard."""

    def run(stream):
        base, made, rows = TaskContext.get().partitionId() << 34, 0, []
        open_pieces, room = [], window  # of the window that is being filled

        def piece(text, start, size):
            return (text["id"], text["doc_tokens"] - text["size"] + start, size, crc32(text["tail"][start : start + size].astype("<u4").tobytes()), text["doc_tokens"])

        def close(pieces):
            nonlocal made
            made, offset, out = made + 1, 0, []
            for text, start, size in pieces:
                out.append((*piece(text, start, size), base | made * 2 + 1, offset))
                offset += size
            return out

        def fill(texts):
            nonlocal open_pieces, room
            index = Neighbours([t["terms"] for t in texts], [t["counts"] for t in texts], weights.value, mean_terms)
            done, following, ranked = [], 0, iter(())
            while True:
                chosen = next((t for t in ranked if index.unused[t]), None)
                if chosen is None:
                    while following < len(texts) and not index.unused[following]:
                        following += 1
                    if following == len(texts):
                        return done
                    chosen = following
                    ranked = index.ranked(chosen)
                index.unused[chosen] = False
                text, start = texts[chosen], 0
                while start < text["size"]:
                    size = min(room, text["size"] - start)
                    open_pieces.append((text, start, size))
                    start, room = start + size, room - size
                    if not room:
                        done += close(open_pieces)
                        open_pieces, room = [], window
                        ranked = index.ranked(chosen) if start < text["size"] else iter(())

        def batch(pieces):
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], [f.split()[0] for f in PIECE.split(", ")])

        for part in stream:
            for row in part.to_pylist():
                tail = np.frombuffer(row["tail"], id_type)
                rows.append({
                    "id": row["id"], "doc_tokens": row["doc_tokens"], "tail": tail, "size": len(tail),
                    "terms": np.frombuffer(row["terms"], np.uint16), "counts": np.frombuffer(row["counts"], np.uint8),
                })
                if len(rows) == SHARD:
                    if done := fill(rows):
                        yield batch(done)
                    rows = []
        done = fill(rows) if rows else []
        left = window - room
        while left:  # the last window becomes full ones of smaller powers of two
            size, taken = 1 << (left.bit_length() - 1), []
            left -= size
            while size:
                text, start, length = open_pieces.pop(0)
                taken.append((text, start, min(size, length)))
                if length > size:
                    open_pieces.insert(0, (text, start + size, length - size))
                size -= min(size, length)
            done += close(taken)
        if done:
            yield batch(done)

    return run


def pack_texts(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The place of every token of ``docs`` in sequences of ``window`` tokens.

    One row per piece of a document: ``id, start`` (the document's tokens before
    it), ``length, ids_crc32, doc_tokens, sequence_id, offset`` (its place in the
    sequence).  An end token closes each document, so a null or empty text is one
    token.  Each token lies in one piece.  Every sequence is full; the last ones of
    a partition are shorter, with a power of two of tokens.  ``window`` must be a
    power of two.  Other columns are not read.
    """
    spark, model = docs.sparkSession, tokenizer_model(tokenizer)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    columns = "id long, doc_tokens long, windows array<long>, tail binary, near long, terms binary, counts binary"
    cut = keep(texts.mapInArrow(_cut_windows(model, window), columns), "token-tails")
    total, mean_terms = cut.agg(F.count("*"), F.avg(F.octet_length("counts"))).first()
    seen = cut.select("terms").mapInArrow(_texts_by_term, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(TERMS)
    frequency[seen["term"].to_numpy()] = seen["n"].to_numpy()
    weights = spark.sparkContext.broadcast(np.log1p((total - frequency + 0.5) / (frequency + 0.5)).clip(1e-3).astype(np.float32))
    id_type = "u2" if len(Transducer(model).texts) <= 1 << 16 else "u4"

    whole = cut.select("id", "doc_tokens", F.posexplode("windows").alias("n", "ids_crc32")).select(
        "id", (F.col("n") * window).cast("long").alias("start"), F.lit(window).cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )
    tails = cut.where(F.octet_length("tail") > 0).select("id", "doc_tokens", "tail", "terms", "counts", "near")
    dealt = tails.repartitionByRange(total // TAILS_PER_PARTITION + 1, "near", "id").sortWithinPartitions("near", "id")
    return whole.union(dealt.drop("near").mapInArrow(_pack(window, id_type, weights, max(mean_terms or 1, 1)), PIECE))


def document_packing(spark, tables: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return pack_texts(spark.read.parquet(f"{tables}/documents.parquet")).withColumnRenamed("id", "doc_id")
