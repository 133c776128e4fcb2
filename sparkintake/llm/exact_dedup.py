"""Exact duplicate texts, found by exchanging compressed fingerprints.

Each partition of the documents sends its sorted fingerprints, Golomb-Rice
coded, to the owner of their range.  Owners answer with a bitmap of those that
another partition also has.  Only texts marked that way are shuffled, and
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm.shared import keep

PER_OWNER = 1_000_000
PER_MESSAGE = 1_000_000
SPARE_BITS = 14
LARGE_GROUPS = 10_000
MESSAGE = "sender long, owner long, n long, code binary, ids binary, entry binary, repeated binary"


def golomb_encode(values: np.ndarray, universe: int) -> bytes:
    """Sorted distinct values below ``universe`` as Golomb-Rice coded gaps."""
    if not len(values):
        return b"\x00"
    low = max(0, int(log2(max(1.0, universe / len(values)))))
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    ends = np.cumsum(gaps >> np.uint64(low)).astype(np.int64) + np.arange(len(values))
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = ((gaps[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    return bytes([low]) + np.packbits(rest.ravel()).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``golomb_encode`` wrote."""
    if not count:
        return np.empty(0, np.uint64)
    low, raw = code[0], np.frombuffer(code, np.uint8, offset=1)
    middle = (low * count + 7) // 8
    rest = np.unpackbits(raw[:middle], count=low * count).reshape(count, low).astype(np.uint64)
    ends = np.flatnonzero(np.unpackbits(raw[middle:]))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low)
    return np.cumsum(gaps + (rest << np.arange(low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def _messages(owners: int, universe: int):
    """Turn a partition's ``(id, fingerprint)`` rows into one message for each owner."""

    def send(sender: int, ids: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(prints, kind="stable")
        ids, prints = ids[order], prints[order]
        bounds = np.searchsorted(prints // np.uint64(universe), np.arange(owners + 1, dtype=np.uint64))
        for owner in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[owner], bounds[owner + 1])
            values, entry, counts = np.unique(prints[part] - np.uint64(owner * universe), return_inverse=True, return_counts=True)
            columns = [[sender], [int(owner)], [len(values)], [golomb_encode(values, universe)], [ids[part].tobytes()],
                       [entry.astype(np.uint32).tobytes()], [np.packbits(counts > 1).tobytes()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()] * 4)],
                ["sender", "owner", "n", "code", "ids", "entry", "repeated"],
            )

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, prints, held, sent = [], [], 0, 0
        base = TaskContext.get().partitionId() << 32
        for batch in stream:
            ids.append(batch.column(0).to_numpy())
            prints.append(batch.column(1).to_numpy().astype(np.uint64))
            held += len(ids[-1])
            if held >= PER_MESSAGE:
                yield from send(base + sent, np.concatenate(ids), np.concatenate(prints))
                ids, prints, held, sent = [], [], 0, sent + 1
        if held:
            yield from send(base + sent, np.concatenate(ids), np.concatenate(prints))

    return run


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each message to one owner, a bitmap of the fingerprints that another message has too."""
    sent = [golomb_decode(code, n) for code, n in zip(messages["code"], messages["n"])]
    values, entry, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split((counts > 1)[entry], np.cumsum(messages["n"].to_numpy())[:-1])
    return pd.DataFrame({"sender": messages["sender"], "owner": messages["owner"], "shared": [np.packbits(x).tobytes() for x in shared]})


def _marked(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids behind the set bits of the answers."""
    for batch in stream:
        for row in batch.to_pylist():
            bits = np.unpackbits(np.frombuffer(row["shared"], np.uint8)) | np.unpackbits(np.frombuffer(row["repeated"], np.uint8))
            ids = np.frombuffer(row["ids"], np.int64)[bits[np.frombuffer(row["entry"], np.uint32)] == 1]
            yield pa.RecordBatch.from_arrays([pa.array(ids)], ["id"])


def suspects(rows: DataFrame) -> DataFrame:
    """Ids of ``rows(id long, print long)`` whose fingerprint may occur more than once.

    No id with a repeated fingerprint is missing; an id without one is listed
    with a chance of about ``2 ** -SPARE_BITS``.
    """
    total = rows.count()
    owners = max(1, ceil(total / PER_OWNER))
    universe = 1 << min(62 - ceil(log2(owners + 1)), ceil(log2(total / owners + 2)) + SPARE_BITS)
    prints = rows.select("id", F.pmod("print", F.lit(owners * universe)).alias("print"))
    messages = keep(prints.mapInArrow(_messages(owners, universe), MESSAGE), "fingerprints")
    answers = messages.select("sender", "owner", "n", "code").groupBy("owner").applyInPandas(_answer, "sender long, owner long, shared binary")
    return (
        messages.select("sender", "owner", "ids", "entry", "repeated").join(answers, ["sender", "owner"])
        .select("ids", "entry", "repeated", "shared").mapInArrow(_marked, "id long")
    )


def with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``rows(id, text_sha256)`` that have a group, with its ``keep_id`` and ``group_size``.

    Groups of more than one in ``LARGE_GROUPS`` rows, of which there are fewer than
    ``LARGE_GROUPS``, are broadcast.  So no task gets all copies of a frequent text.
    """
    large = F.col("group_size") * LARGE_GROUPS > rows.count()
    looked_up = rows.join(F.broadcast(groups.where(large)), "text_sha256", "left")
    others = looked_up.where("keep_id is null").select(rows.columns).join(groups.where(~large), "text_sha256")
    return looked_up.where("keep_id is not null").unionByName(others)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the row of its text that stays, and how many share the text.

    Returns ``id, keep_id, group_size, kept, text_sha256``.  Texts are equal when
    their bytes are; a null text counts as empty, so null and empty texts form one
    group.  Of equal texts the row with the largest id stays; rows that repeat an id
    and its text stay or go together.  A row without an id stays alone.  An empty
    table gives no rows, and other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    marked = keep(suspects(texts.where("id is not null").select("id", F.xxhash64("text").alias("print"))), "suspects")
    compared = keep(texts.join(marked, "id", "left_semi").select("id", "text"), "suspect-texts")
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    groups = keep(
        compared.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1").select(digest, "keep_id", "group_size"),
        "equal-texts",
    )
    found = with_groups(compared.select("id", digest), groups).distinct()
    return (
        texts.select("id", digest).join(found, ["id", "text_sha256"], "left")
        .select(
            "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"), "text_sha256",
        )
    )


def document_duplicates(spark, tables: str) -> DataFrame:
    """Every document with the duplicate group of its text."""
    return duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet")).withColumnRenamed("id", "doc_id")
