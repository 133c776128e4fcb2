"""Byte-level BPE as a streaming transducer.

Text is cut into units by the tokenizer's split pattern.  Each unit is read byte
by byte; for every position the transducer knows the last token of the encoding
of what was read so far.  No later token can begin further back than the longest
token is long, which gives the lookahead: where the encodings of all positions
within it pass through one boundary, the tokens before that boundary are final
and leave the window.  Decoding feeds token bytes through an incremental UTF-8
state machine.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import textbytes as tb

CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
# Units whose ids a worker keeps, and bytes of text that it encodes at a time.
KEPT_UNITS = 200_000
TEXT_BYTES = 1 << 20


def split_units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of the units of all texts between ``bounds``; a unit ends where the next begins.

    Units are contractions, or runs of letters, of numbers or of other characters
    with one space before them; white space before a text's next word keeps its
    last character apart.
    """
    if not len(data):
        return np.empty(0, np.int64)
    edges = np.unique(bounds[bounds < len(data)])
    classes = tb.byte_classes(data)
    opens = np.ones(len(data), bool)
    np.not_equal(classes[1:], classes[:-1], out=opens[1:])
    opens[edges] = True
    first, last = tb.runs(classes == tb.SPACE, bounds)
    inner = ~np.isin(last, bounds)
    last = last[inner]
    tail = last - 1
    while (back := (data[tail] & 0xC0) == 0x80).any():
        tail = tail - back
    opens[tail] = True
    opens[last] = data[tail] != 0x20
    quotes = np.flatnonzero((data == 0x27) & opens)
    room = np.append(bounds[bounds > 0], len(data))
    room = room[np.searchsorted(room, quotes, side="right")] - quotes
    for ending in CONTRACTIONS:
        found = quotes[room >= len(ending)]
        for k, letter in enumerate(ending.encode()):
            found = found[data[found + k] == letter]
        opens[found + 1] = False
        after = found + len(ending)
        after = after[after < len(data)]
        opens[after[classes[after] == tb.LETTER]] = True
    return np.flatnonzero(opens)


def equal_units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each unit, equal for equal bytes, and the first unit of each code.

    Units that follow each other over all of ``data`` are grouped by hash; those whose
    bytes are not those of their group's first unit get codes of their own.
    """
    codes, values = pd.factorize(hashes)
    example = np.empty(len(values), np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    sizes, first = ends - starts, example[codes]
    copy = data[np.minimum(tb.ragged(starts[first], sizes), len(data) - 1)]
    other = sizes != sizes[first]
    other[np.searchsorted(starts, np.flatnonzero(copy != data), side="right") - 1] = True
    if other.any():
        own: dict[bytes, int] = {}
        more = []
        for i in np.flatnonzero(other).tolist():
            unit = data[starts[i] : ends[i]].tobytes()
            if unit not in own:
                own[unit] = len(example) + len(more)
                more.append(i)
            codes[i] = own[unit]
        example = np.append(example, more)
    return codes, example


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        characters = _byte_characters()
        as_bytes = lambda token: bytes(characters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        texts = {i: b for b, i in self.ids.items()} | {i: b for b, i in self.special.items()}
        self.texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.text_sizes = np.array([len(t) for t in self.texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (self.ids[as_bytes(t)] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            self.rank[left, right] = rank
            self.parts.setdefault(self.ids[self.texts[left] + self.texts[right]], (rank, left, right))
        self.lookahead = max(map(len, self.ids))
        self.endings = {t[i:] for t in self.ids for i in range(len(t))}
        self.openings = dict.fromkeys((t[:i] for t in self.ids for i in range(1, len(t))), -1) | self.ids
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, dict[int, list[tuple[int, float]]]] = {1: {}, 2: {}}
        self.forget()

    def forget(self) -> None:
        """Drop what is kept from earlier units."""
        self.slots: dict[bytes, int] = {}
        self.starts, self.sizes, self.encoded = array("q"), array("q"), array("I")
        self.follows.clear()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it is built, with the merge that ends each."""
        found = self.edges[side].get(token)
        if found is None:
            at, found = token, [(token, float("inf"))]
            while at in self.parts:
                ends, at = self.parts[at][0], self.parts[at][side]
                found.append((at, ends))
            self.edges[side][token] = found
        return found

    def _first_crossing(self, left: int, right: int) -> tuple[int, int] | None:
        """The pair that the merge list would join across the boundary of two tokens."""
        ranks, rights, first, pair = self.rank, self._edge(right, 1), float("inf"), None
        for a, a_ends in self._edge(left, 2):
            for b, b_ends in rights:
                rank = ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends and rank < first:
                    first, pair = rank, (a, b)
        return pair

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` can come after ``before``, or first where that is -1."""
        key = (before, token)
        known = self.follows.get(key)
        if known is None:
            if before < 0:
                parts = self.parts.get(token)
                known = parts is None or (
                    self._first_crossing(*parts[1:]) == parts[1:] and all(self._may_follow(-1, p) for p in parts[1:])
                )
            else:
                known = self._may_follow(-1, token) and self._first_crossing(before, token) is None
            self.follows[key] = known
        return known

    def encode_unit(self, unit: bytes) -> list[int]:
        """Token ids of one unit, in memory bounded by the lookahead."""
        return self._encode_short(unit) if len(unit) <= self.lookahead else self._encode_long(unit)

    def _encode_short(self, unit: bytes) -> list[int]:
        """Encode a unit that fits into the lookahead.

        Only one row of tokens that may follow each other spells the unit.  The
        longest token is tried first; a boundary from which no row goes on is
        left for good.
        """
        openings, known, size = self.openings, self.follows, len(unit)
        at, ends, found, closed, options = 0, [0], [], set(), []
        while at < size:
            if len(options) == len(found):
                matches, end = [], at + 1
                while end <= size and (token := openings.get(unit[at:end])) is not None:
                    if token >= 0:
                        matches.append((token, end))
                    end += 1
                options.append(matches)
            before = found[-1] if found else -1
            while options[-1]:
                token, end = options[-1].pop()
                if end not in closed and ((fits := known.get((before, token))) or fits is None and self._may_follow(before, token)):
                    found.append(token)
                    ends.append(end)
                    at = end
                    break
            else:
                closed.add(at)
                options.pop()
                found.pop()
                ends.pop()
                at = ends[-1]
        return found

    def _encode_long(self, unit: bytes) -> list[int]:
        """Read a unit byte by byte and pass on tokens once they are final."""
        ids, endings, known, follows = self.ids, self.endings, self.follows, self._may_follow
        done: list[int] = []
        base, last = 0, [-1]
        for end in range(1, len(unit) + 1):
            start = end - 1
            while start >= base and (text := unit[start:end]) in endings:
                token = ids.get(text)
                if token is not None:
                    before = last[start - base]
                    if (fits := known.get((before, token))) or fits is None and follows(before, token):
                        last.append(token)
                        break
                start -= 1
            else:
                raise ValueError(f"no token ends at byte {end} of {unit[:80]!r}")
            if end - base > 8 * self.lookahead:
                stable = self._stable(last, end - base)
                done += self._path(last, stable)
                last, base = last[stable:], base + stable
        return done + self._path(last, len(unit) - base)

    def _stable(self, last: list[int], end: int) -> int:
        """The last boundary that every encoding within the lookahead passes through."""
        open_ends = set(range(end - self.lookahead + 1, end + 1))
        while len(open_ends) > 1:
            furthest = max(open_ends)
            open_ends.remove(furthest)
            open_ends.add(furthest - len(self.texts[last[furthest]]))
        return open_ends.pop()

    def _path(self, last: list[int], end: int) -> list[int]:
        found = []
        while end > 0:
            found.append(last[end])
            end -= len(self.texts[last[end]])
        return found[::-1]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a batch and the offset of each text's first id.

        Special tokens written out in a text become their own id.
        """
        return self.encode_with_units(data, offsets)[:2]

    def encode_with_units(self, data: np.ndarray, offsets: np.ndarray):
        """As ``encode``, with the hash of every unit and the offset of each text's first unit."""
        if not len(data):
            nothing = np.zeros(len(offsets), np.int64)
            return np.empty(0, np.uint32), nothing, np.empty(0, np.uint64), nothing
        bounds, whole = offsets, data.tobytes()
        marks = []
        for text in self.special:
            at = whole.find(text)
            while at >= 0:
                if at + len(text) <= offsets[np.searchsorted(offsets, at, side="right")]:
                    marks.append((at, at + len(text)))
                at = whole.find(text, at + len(text))
        if marks:
            bounds = np.unique(np.concatenate([offsets, np.array(marks).ravel()]))
        starts = split_units(data, bounds)
        for first, end in marks:
            starts = starts[(starts <= first) | (starts >= end)]
        ends = np.append(starts[1:], len(data))
        hashes = tb.span_hashes(tb.prefix_hashes(data), starts, ends)
        codes, example = equal_units(data, starts, ends, hashes)
        if len(self.slots) > KEPT_UNITS:
            self.forget()
        units = [whole[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
        slots = [self.slots.get(unit, -1) for unit in units]
        for i in [i for i, slot in enumerate(slots) if slot < 0]:
            unit = units[i]
            tokens = [self.special[unit]] if unit in self.special else self.encode_unit(unit)
            slots[i] = self.slots[unit] = len(self.starts)
            self.starts.append(len(self.encoded))
            self.sizes.append(len(tokens))
            self.encoded.extend(tokens)
        slots = np.array(slots)
        sizes, begins = np.array(self.sizes)[slots], np.array(self.starts)[slots]
        packed = np.array(self.encoded)[tb.ragged(begins, sizes)]
        local = np.cumsum(sizes) - sizes
        ids = packed[tb.ragged(local[codes], sizes[codes])]
        totals, firsts = np.append(0, np.cumsum(sizes[codes])), np.searchsorted(starts, offsets)
        return ids, totals[firsts], hashes, firsts

    def decode(self, ids: np.ndarray, block: int = 1 << 16) -> Iterator[str]:
        """Text of ``ids`` in pieces; bytes that are not UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), block):
            part = ids[at : at + block]
            yield machine.decode(self.text_data[tb.ragged(self.text_starts[part], self.text_sizes[part])].tobytes())
        yield machine.decode(b"", final=True)


@lru_cache(2)
def transducer(model: bytes) -> Transducer:
    """The transducer of a tokenizer file, kept for a worker's next tasks."""
    return Transducer(model)


def tokenizer_model(path: str | None = None) -> bytes:
    """Contents of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, ids array<int>, decoded string`` of every text.

    A null text counts as empty and has no ids.  Texts are encoded where they are
    read, without a shuffle; other columns of ``docs`` are not read.
    """
    model = tokenizer_model(tokenizer)

    def run(stream):
        coder = transducer(model)
        for part, data, offsets in tb.batches(stream, limit=TEXT_BYTES):
            ids, firsts = coder.encode(data, offsets)
            decoded = ["".join(coder.decode(ids[a:b])) for a, b in zip(firsts[:-1], firsts[1:])]
            lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, "id long, ids array<int>, decoded string")


def _id_digests(stream):
    for batch in stream:
        ids = batch.column("ids")
        values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
        digests = [hashlib.sha256(values[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(bounds), pa.int64()), pa.array(digests, pa.string()), batch.column("decoded_sha256")],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def document_tokens(spark, tables: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"))
    digested = encoded.select("id", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
    return digested.mapInArrow(_id_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
