"""Near-duplicate texts by a Hamming join of b-bit MinHash signatures.

A signature is split into chunks.  By the pigeonhole principle two signatures
with fewer than ``2 * CHUNKS`` differing symbols agree, in some chunk, on all
symbols but one at most.  So each chunk is indexed once for every symbol left
out, and every pair within that distance meets under a common key.  Texts that
meet are then compared on their full shingle sets.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import textbytes as tb
from sparkintake.llm.components import connected_components
from sparkintake.llm.shared import keep

CHUNKS = 10
SYMBOLS = 6
TEXTS_PER_TASK = 1000
FILTER_WORDS = 1 << 20
_SEEDS = tb.mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64) * tb.BASE)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the ``size``-word shingles of each text, sorted, and each text's first.

    A text with fewer words has one shingle, all of them.
    """
    starts, _, words = tb.words(data, offsets)
    firsts = tb.row_bounds(starts, offsets)
    found = np.diff(firsts)
    counts = np.where(found >= size, found - size + 1, np.minimum(found, 1))
    at = tb.ragged(firsts[:-1], counts)
    length = np.repeat(np.minimum(found, size), counts)
    hashes = length.astype(np.uint64)
    for k in range(size):
        inside = length > k
        hashes[inside] = hashes[inside] * tb.BASE + words[at[inside] + k]
    hashes = tb.mix(hashes)
    bounds = np.append(0, np.cumsum(counts))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def _signatures(size: int):
    """The number of shingles, two hashes of the whole set, and the signature of each text."""

    def run(stream):
        for part, data, offsets in tb.batches(stream):
            hashes, firsts = shingles(data, offsets, size)
            sizes = np.diff(firsts)
            filled = np.flatnonzero(sizes)
            signature = np.zeros((len(part), len(_SEEDS)), np.uint16)
            whole = np.zeros((2, len(part)), np.uint64)
            if len(filled):
                heads = firsts[filled]
                for k, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), heads)
                    signature[filled, k] = tb.mix(least) >> np.uint64(48)
                whole[0, filled] = np.add.reduceat(hashes, heads)
                whole[1, filled] = np.add.reduceat(tb.mix(hashes ^ _SEEDS[0]), heads)
            nothing = sizes == 0
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(sizes, pa.int64()), pa.array(whole[0].view(np.int64), mask=nothing), pa.array(whole[1].view(np.int64), mask=nothing),
                pa.array([row.tobytes() for row in signature], pa.binary()),
            ], ["id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _keys(stream):
    """Every chunk of a signature with each of its symbols left out in turn."""
    for batch in stream:
        if not len(batch):
            continue
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).astype(np.uint64).reshape(len(batch), CHUNKS, SYMBOLS)
        spread = tb.mix(symbols + (np.arange(SYMBOLS, dtype=np.uint64) << np.uint64(16)) + (np.arange(CHUNKS, dtype=np.uint64)[:, None] << np.uint64(32)))
        left = spread.sum(axis=2, keepdims=True, dtype=np.uint64) - spread
        keys = tb.mix(left + np.arange(SYMBOLS, dtype=np.uint64)).reshape(len(batch), -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("id").to_numpy(), keys.shape[1]))], ["key", "id"]
        )


def _meetings(stream):
    """Link the ids of sorted ``(key, id)`` rows to the first id under their key.

    The first and last key of a partition may go on in another one, so their first
    ids are returned too, with the key.
    """
    last = None
    for batch in stream:
        if not len(batch):
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
        opens = np.append(last is None or keys[0] != last[0], keys[1:] != keys[:-1])
        heads = np.maximum.accumulate(np.where(opens, np.arange(len(keys)), -1))
        least = np.where(heads < 0, ids[0] if last is None else last[1], ids[heads])
        other = least != ids
        src, dst, key = ids[other], least[other], np.zeros(int(other.sum()), np.int64)
        edge = np.zeros(len(src), bool)
        if last is None:
            src, dst, key, edge = np.append(src, ids[0]), np.append(dst, ids[0]), np.append(key, keys[0]), np.append(edge, True)
        last = (keys[-1], least[-1])
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), pa.array(key, mask=~edge)], ["src", "dst", "key"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last[1]]), pa.array([last[1]]), pa.array([last[0]])], ["src", "dst", "key"])


def _common(hashes: np.ndarray, firsts: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many shingles each two of some sets share."""
    count = len(firsts) - 1
    values, entry, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.cumsum(seen > 1) - 1
    rows, at = np.repeat(np.arange(count), np.diff(firsts)), order[entry]
    shared = seen[entry] > 1
    rows, at = rows[shared], at[shared]
    by_column = np.argsort(at, kind="stable")
    rows, at = rows[by_column], at[by_column]
    total = np.zeros((count, count), np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, columns):
        a, b = np.searchsorted(at, [low, low + columns])
        part = np.zeros((count, columns), np.float32)
        part[rows[a:b], at[a:b] - low] = 1
        total += part @ part.T
    return total


def _linked(size: int, percent: int):
    """The smallest id that each text of a task reaches over confirmed links."""

    def run(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["group", "id"], ignore_index=True)
        ids, groups = texts["id"].to_numpy(), texts["group"].to_numpy()
        data, offsets = tb.text_bytes(pa.array(texts["text"], pa.string()))
        hashes, firsts = shingles(data, offsets, size)
        sizes, reached = np.diff(firsts), ids.copy()
        edges = np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), len(ids))
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                common = _common(hashes[firsts[a] : firsts[b]], firsts[a : b + 1] - firsts[a]).astype(np.int64)
                links = 100 * common >= percent * (sizes[a:b, None] + sizes[a:b] - common)
                np.fill_diagonal(links, True)
                labels = np.arange(b - a)
                while True:
                    least = np.where(links, labels, b - a).min(axis=1)
                    least = least[least]
                    if (least == labels).all():
                        break
                    labels = least
                reached[a:b] = ids[a:b][labels]
        return pd.DataFrame({"src": ids, "dst": reached})

    return run


def _only_marked(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows whose ``id`` may be among those of ``marks``: all that are, and few others.

    The marked ids set bits in a table of ``FILTER_WORDS`` 64-bit words at most, so it
    can be broadcast at any size of the input.  The fuller it is, the more rows pass.
    """
    hashed = F.xxhash64("id")
    word = F.pmod(F.shiftright(hashed, 6), F.lit(FILTER_WORDS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))
    words = marks.groupBy(word.alias("word")).agg(F.bit_or(flag).alias("bits"))
    return rows.join(F.broadcast(words), (F.col("word") == word) & (F.col("bits").bitwiseAND(flag) != 0), "left_semi")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the smallest id of its near-duplicate component.

    Returns ``id, n_shingles, component_id, kept``.  Two texts are linked when their
    sets of ``words``-word shingles overlap by ``percent`` of the union at least;
    components follow links over any number of steps.  Words lie between white
    space, with A-Z lower-cased.  Texts with equal sets stand for each other, so a
    group of copies costs one comparison.  A null, empty or wordless text has no
    shingles and stays alone, as does a row without an id.  Different texts need
    different ids; other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = keep(texts.mapInArrow(_signatures(words), "id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    distinct = keep(
        sets.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "distinct-sets"
    )
    keys = distinct.select("id", "signature").mapInArrow(_keys, "key long, id long")
    met = keep(keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(_meetings, "src long, dst long, key long"), "meetings")
    edges = met.where("key is not null").select("src", "key")
    across = edges.join(edges.groupBy("key").agg(F.min("src").alias("dst")), "key").select("src", "dst")
    candidates = keep(connected_components(met.where("key is null").select("src", "dst").union(across)), "candidates")

    counts = candidates.groupBy("component").agg(F.count("*").alias("members"))
    parts = F.ceil(F.col("members") / TEXTS_PER_TASK).cast("int")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(candidates.count() / TEXTS_PER_TASK))
    own, other = F.col("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = keep(
        candidates.join(counts, "component").withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .select(F.col("node").alias("id"), "component", "parts", "own", other.alias("other"))
        .select("id", F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other")).alias("group"), "parts", "component")
        .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("group")))
        .select("id", "group", "task"), "comparisons",
    )
    # Most texts meet no other one; they are left out before the texts are shuffled.
    compared = _only_marked(texts, dealt).join(dealt, "id")
    links = compared.groupBy("task").applyInPandas(_linked(words, percent), "src long, dst long")
    components = keep(connected_components(links), "components")

    known = distinct.join(components, distinct.id == components.node, "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sets.drop("signature").join(known, ["set_a", "set_b"], "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark, tables: str) -> DataFrame:
    """Every document's component of texts that share 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85).withColumnRenamed("id", "doc_id")
