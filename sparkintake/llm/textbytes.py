"""Array operations on batches of texts, held as one byte buffer with row offsets.

Arrow already stores a column of texts that way, so nothing is copied into
Python strings.  Words are found and hashed for a whole batch at once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

LETTER, NUMBER, SPACE, OTHER = range(4)
UNICODE_SPACES = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[list(WHITE_SPACE)] = False

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``, kept between batches."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        size = 1 << max(20, count.bit_length())
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 1 << 23:
            _powers[int(base)] = known
    return known[:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[rows[0] : rows[-1]], rows - rows[0]


def slices(offsets: np.ndarray, limit: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def batches(stream: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20):
    """``(part of the batch, bytes, offsets)`` of about ``limit`` bytes of text each."""
    for batch in stream:
        data, offsets = text_bytes(batch.column(column))
        for first, last in slices(offsets, limit):
            low, high = offsets[first], offsets[last]
            yield batch.slice(first, last - first), data[low:high], offsets[first : last + 1] - low


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true positions; no run crosses a row's end."""
    if not len(member):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    opens = member.copy()
    opens[1:] &= ~member[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[firsts] = member[firsts]
    closes = member.copy()
    closes[:-1] &= ~member[1:]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[lasts] = member[lasts]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of ``data``, modulo 2**64."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span from the prefix hashes; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, hash)`` of each word between white space, with A-Z lower-cased."""
    starts, ends = runs(IS_WORD_BYTE[data], offsets)
    return starts, ends, span_hashes(prefix_hashes(LOWER[data]), starts, ends)


def row_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For spans sorted by start, the index of each row's first span, and their number at the end."""
    return np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given ranges, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    begins = np.cumsum(lengths) - lengths
    return np.repeat(starts - begins, lengths) + np.arange(total)


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, block: int = 4096) -> np.ndarray:
    """The given spans of ``data``, one after the other, copied a block of spans at a time."""
    parts = [data[ragged(starts[i : i + block], lengths[i : i + block])] for i in range(0, len(starts), block)]
    return np.concatenate([*parts, data[:0]])


def equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray, block: int = 4096) -> np.ndarray:
    """Whether the spans that start at ``a`` and ``b`` hold the same bytes; no length may be 0."""
    parts = [np.empty(0, bool)]
    for i in range(0, len(a), block):
        own = lengths[i : i + block]
        same = data[ragged(a[i : i + block], own)] == data[ragged(b[i : i + block], own)]
        parts.append(np.logical_and.reduceat(same, np.cumsum(own) - own))
    return np.concatenate(parts)


@lru_cache(1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[UNICODE_SPACES] = SPACE
    return table


def characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code point and number of bytes of the UTF-8 characters that begin at the given places."""
    lead = data[at]
    size = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(size == 1, lead, lead & (0x7F >> size)).astype(np.int64)
    for k in range(1, 4):
        more = size > k
        code[more] = (code[more] << 6) | (data[at[more] + k] & 0x3F)
    return code, size


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = _classes()
    classes = table[data]
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        code, size = characters(data, leads)
        for k in range(4):
            classes[leads[size > k] + k] = table[code[size > k]]
    return classes
