"""Passages that repeat across or within documents, found by sorting suffixes.

Comparing all suffixes of a corpus is too much, so the text picks the ones to
compare: in every stretch of ``length`` bytes the substring with the least hash
is its anchor, and equal stretches have equal anchors.  Anchors that occur once
are dropped after an exchange of compressed fingerprints.  Around the others, a
merge sort puts equal stretches next to each other.  It compares two suffixes by
the hashes of their prefixes, with a binary search for the first difference, and
what it finds equal is verified byte by byte.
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
from sparkintake.llm.shared import keep

LENGTH = 100
ANCHORS_PER_OWNER = 2_000_000
REGIONS_PER_OWNER = 40_000
HOT_REGIONS = 40_000
MESSAGE = pa.struct([("owner", pa.int64()), ("n", pa.int64()), ("code", pa.binary()), ("counts", pa.binary())])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of stretches with one anchor: first stretch, last stretch, anchor and its hash."""
    size = length // 2
    width = length - size + 1
    sizes = np.diff(offsets)
    valid = np.ones(len(data), bool)
    tails = np.minimum(sizes, length - 1)
    valid[tb.ragged(offsets[1:] - tails, tails)] = False
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    sums = tb.prefix_hashes(data)
    hashes = tb.mix((sums[size:] - sums[:-size]) * tb.powers(tb.BASE_INVERSE, len(data) + 1)[: len(data) + 1 - size])
    least, place, covered = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while covered < width:
        step = min(covered, width - covered)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        covered += step
    chosen = place[starts].astype(np.int64)
    opens = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)))
    closes = np.append(opens[1:], len(starts)) - 1
    return starts[opens], starts[closes], chosen[opens], hashes[chosen[opens]]


def _fingerprints(length: int, owners: int, universe: int):
    """Where the anchors of a few documents stand, in the order of their prints, and a message to each owner."""

    def run(stream):
        base, made = TaskContext.get().partitionId() << 32, 0
        for part, data, offsets in tb.batches(stream, limit=2 << 20):
            _, _, at, prints = anchors(data, offsets, length)
            rows = np.searchsorted(offsets, at, side="right") - 1
            prints = prints % np.uint64(owners * universe)
            order = np.argsort(prints)
            prints, rows, at = prints[order], rows[order], at[order]
            bounds = np.searchsorted(prints // np.uint64(universe), np.arange(owners + 1, dtype=np.uint64))
            messages = []
            for owner in np.flatnonzero(np.diff(bounds)).tolist():
                values, counts = np.unique(prints[bounds[owner] : bounds[owner + 1]] - np.uint64(owner * universe), return_counts=True)
                messages.append({"owner": owner, "n": len(values), "code": golomb_encode(values, universe), "counts": counts.astype(np.uint32).tobytes()})
            yield pa.RecordBatch.from_arrays([
                pa.array([base + made]), pa.array([part.column(0).to_numpy().tobytes()]), pa.array([rows.astype(np.uint32).tobytes()]),
                pa.array([(at - offsets[rows]).astype(np.uint32).tobytes()]), pa.array([messages], pa.list_(MESSAGE)),
            ], ["sender", "ids", "rows", "places", "messages"])
            made += 1

    return run


def _answers(hot_regions: int):
    """Two bitmaps for each message: anchors that occur again, and those that occur very often."""

    def run(messages: pd.DataFrame) -> pd.DataFrame:
        sent = [golomb_decode(code, n) for code, n in zip(messages["code"], messages["n"])]
        _, entry = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(entry, weights=np.concatenate([np.frombuffer(c, np.uint32) for c in messages["counts"]]))[entry]
        totals = np.split(totals, np.cumsum(messages["n"].to_numpy())[:-1])
        return pd.DataFrame({
            "sender": messages["sender"], "owner": messages["owner"],
            "again": [np.packbits(t > 1).tobytes() for t in totals], "hot": [np.packbits(t > hot_regions).tobytes() for t in totals],
        })

    return run


def _marked(stream):
    """For each document, the places of its repeated anchors, doubled, plus one for hot ones."""
    for batch in stream:
        for row in batch.to_pylist():
            answers = sorted(row["answers"], key=lambda a: a["owner"])
            sent = {m["owner"]: np.frombuffer(m["counts"], np.uint32) for m in row["messages"]}
            again, hot = (
                np.concatenate([np.repeat(np.unpackbits(np.frombuffer(a[k], np.uint8), count=len(sent[a["owner"]])), sent[a["owner"]]) for a in answers])
                for k in ("again", "hot")
            )
            chosen = np.flatnonzero(again)
            rows = np.frombuffer(row["rows"], np.uint32)[chosen]
            places = np.frombuffer(row["places"], np.uint32)[chosen].astype(np.int64) * 2 + hot[chosen]
            order = np.argsort(rows, kind="stable")
            found, firsts = np.unique(rows[order], return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.frombuffer(row["ids"], np.int64)[found]),
                pa.ListArray.from_arrays(pa.array(np.append(firsts, len(order)), pa.int32()), pa.array(places[order])),
            ], ["id", "places"])


def _regions(length: int, owners: int):
    """Send the bytes around each repeated anchor to the owner of the anchor.

    A hot anchor's stretches are sent one by one to the owners of their own
    hashes, so that no owner gets all documents that share a passage.
    """

    def run(stream):
        for part, data, offsets in tb.batches(stream, limit=2 << 20):
            first, last, at, keys = anchors(data, offsets, length)
            rows = np.searchsorted(offsets, at, side="right") - 1
            lists = part.column("places")
            counts = np.diff(lists.flatten().offsets.to_numpy()[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))])
            flat = lists.flatten().flatten().to_numpy()
            known = np.sort(np.repeat(offsets[:-1], counts) * 2 + flat)
            found = np.minimum(np.searchsorted(known, at * 2), max(len(known) - 1, 0))
            marked = (known[found] >> 1 == at) if len(known) else np.zeros(len(at), bool)
            first, last, at, keys, rows, hot = (x[marked] for x in (first, last, at, keys, rows, known[found] & 1 if len(known) else at))
            if hot.any():
                hot = hot == 1
                counts = last[hot] - first[hot] + 1
                single = tb.ragged(first[hot], counts)
                prints = tb.span_hashes(tb.prefix_hashes(data), single, single + length)
                first, last = np.append(first[~hot], single), np.append(last[~hot], single)
                at, rows = np.append(at[~hot], np.repeat(at[hot], counts)), np.append(rows[~hot], np.repeat(rows[hot], counts))
                keys = np.append(keys[~hot], prints)
            owner = (keys % np.uint64(owners)).astype(np.int64)
            order = np.argsort(owner, kind="stable")
            first, last, at, keys, rows, owner = (x[order] for x in (first, last, at, keys, rows, owner))
            sizes, ids = last - first + length, part.column("id").to_numpy()[rows]
            # Equal regions of one batch share a copy of their text.
            whole = tb.span_hashes(tb.prefix_hashes(data), first, last + length) + tb.mix(keys)
            _, example, entry = np.unique(whole, return_index=True, return_inverse=True)
            shared = np.minimum(sizes, sizes[example[entry]])
            own = ~tb.equal_spans(data, first, first[example[entry]], shared) | (sizes != shared)
            own[example] = True
            text = tb.gather(data, first[own], sizes[own])
            cuts, filled = np.append(0, np.cumsum(np.where(own, sizes, 0))), np.unique(owner)
            bounds = np.append(np.searchsorted(owner, filled), len(owner))
            spans = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:])]
            begins, places = first - offsets[rows], np.where(own, cuts[:-1], cuts[example[entry]])
            yield pa.RecordBatch.from_pydict({
                "owner": pa.array(filled), "keys": pa.array([keys[s].tobytes() for s in spans], pa.binary()),
                "ids": pa.array([ids[s].tobytes() for s in spans], pa.binary()), "begins": pa.array([begins[s].tobytes() for s in spans], pa.binary()),
                "sizes": pa.array([sizes[s].tobytes() for s in spans], pa.binary()), "anchors": pa.array([(at - first)[s].tobytes() for s in spans], pa.binary()),
                "places": pa.array([(places[s] - cuts[s.start]).tobytes() for s in spans], pa.binary()),
                "text": pa.array([text[cuts[s.start] : cuts[s.stop]].tobytes() for s in spans], pa.binary()),
            })

    return run


class Suffixes:
    """Suffixes of a text that are compared on their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.sums = tb.prefix_hashes(data)
        self.scale = tb.powers(tb.BASE_INVERSE, len(data) + 1)

    def agree(self, a: np.ndarray, b: np.ndarray, size) -> np.ndarray:
        """Whether the prefixes of ``size`` bytes have equal hashes."""
        return (self.sums[a + size] - self.sums[a]) * self.scale[a] == (self.sums[b + size] - self.sums[b]) * self.scale[b]

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; false where they are equal.

        The common prefix is found by binary search over prefix hashes.
        """
        result = np.zeros(len(a), bool)
        differ = np.flatnonzero(~self.agree(a, b, self.length))
        a, b = a[differ], b[differ]
        same, limit = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(ceil(log2(self.length))):
            middle = (same + limit) >> 1
            equal = self.agree(a, b, middle)
            same, limit = np.where(equal, middle, same), np.where(equal, limit, middle)
        result[differ] = self.data[a + same] < self.data[b + same]
        return result

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order of ``starts`` within each of the consecutive ``groups``; equal suffixes keep theirs.

        A bottom-up merge sort: in each round every suffix looks up its rank in the
        run that its own is merged with.
        """
        heads = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        counts = np.diff(np.append(heads, len(groups)))
        head, count = np.repeat(heads, counts), np.repeat(counts, counts)
        order, index = np.arange(len(starts)), np.arange(len(starts))
        width = 1
        while width < counts.max(initial=1):
            busy = np.flatnonzero(count > width)
            inner = index[busy] - head[busy]
            run = inner // width
            low = np.minimum((run ^ 1) * width, count[busy])
            high = np.minimum(low + width, count[busy])
            low, high, other = low + head[busy], high + head[busy], low + head[busy]
            own, second = starts[order[busy]], run & 1 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                theirs, mine, late = starts[order[middle]], own[open_], second[open_]
                # Of equal suffixes, those of the first run come first.
                less = self.before(np.where(late, mine, theirs), np.where(late, theirs, mine)) ^ late
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            merged = order.copy()
            merged[head[busy] + (run & ~1) * width + inner % width + low - other] = order[busy]
            order, width = merged, 2 * width
        return order

    def equal_bytes(self, a: np.ndarray, b: np.ndarray, block: int = 1 << 16) -> np.ndarray:
        """Whether the suffixes really have the same first ``length`` bytes."""
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        parts = [(windows[a[i : i + block]] == windows[b[i : i + block]]).all(axis=1) for i in range(0, len(a), block)]
        return np.concatenate([*parts, np.empty(0, bool)])


def _repeats(length: int):
    """Spans covered by stretches that an earlier place of the corpus has too."""

    def run(messages: pd.DataFrame) -> pd.DataFrame:
        read = lambda name, kind: np.frombuffer(b"".join(messages[name]), kind)
        keys, ids, begins, sizes, at = read("keys", np.uint64), *(read(n, np.int64) for n in ("ids", "begins", "sizes", "anchors"))
        data, texts = read("text", np.uint8), messages["text"].map(len).to_numpy()
        cuts = read("places", np.int64) + np.repeat(np.cumsum(texts) - texts, messages["ids"].map(len).to_numpy() // 8)
        order = np.lexsort((begins, ids))
        keys, ids, begins, sizes, at, cuts = (x[order] for x in (keys, ids, begins, sizes, at, cuts))
        suffixes = Suffixes(data, length)
        whole = tb.mix(tb.span_hashes(suffixes.sums, cuts, cuts + sizes) + tb.mix(keys + at.astype(np.uint64)))
        _, firsts, entry = np.unique(whole, return_index=True, return_inverse=True)
        copy_of = firsts[entry]
        later = np.flatnonzero((copy_of != np.arange(len(ids))) & (sizes == sizes[copy_of]))
        later = later[tb.equal_spans(data, cuts[later], cuts[copy_of[later]], sizes[later])]
        rest = np.ones(len(ids), bool)
        rest[later] = False
        rest = np.flatnonzero(rest)
        _, group, seen = np.unique(keys[rest], return_inverse=True, return_counts=True)
        rest, group = rest[seen[group] > 1], group[seen[group] > 1]
        counts = sizes[rest] - length + 1
        region = np.repeat(rest, counts)
        shift = tb.ragged(np.zeros(len(rest), np.int64), counts)
        groups = np.repeat(group, counts) * (length + 1) + at[region] - shift
        by_group = np.argsort(groups, kind="stable")
        region, shift, groups = region[by_group], shift[by_group], groups[by_group]
        starts = cuts[region] + shift
        order = suffixes.sort(starts, groups)
        pairs = np.flatnonzero((groups[1:] == groups[:-1]) & suffixes.agree(starts[order[:-1]], starts[order[1:]], length)) if len(order) else order
        found = order[pairs + 1][suffixes.equal_bytes(starts[order[pairs]], starts[order[pairs + 1]])] if len(pairs) else pairs
        doc = np.append(ids[later], ids[region[found]])
        start = np.append(begins[later], (begins[region] + shift)[found])
        end = np.append(begins[later] + sizes[later], start[len(later) :] + length)
        order = np.lexsort((start, doc))
        return merged_spans(doc[order], start[order], end[order])

    return run


def merged_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Join spans of a document that touch or overlap; they come sorted by document and start."""
    if not len(doc):
        return pd.DataFrame({"id": doc, "start": start, "end": end})
    opened = np.append(True, doc[1:] != doc[:-1])
    lifted = np.cumsum(opened) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + lifted) - lifted
    heads = np.flatnonzero(opened | np.append(True, start[1:] > reach[:-1]))
    return pd.DataFrame({"id": doc[heads], "start": start[heads], "end": reach[np.append(heads[1:], len(doc)) - 1]})


def _cut(stream):
    """Take a text's spans out of its bytes."""
    for batch in stream:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            found = sorted((s["start"], s["end"]) for s in found)
            start, end = (np.array(x, np.int64) for x in zip(*found))
            own = merged_spans(np.zeros(len(found), np.int64), start, end)
            data, stay = np.frombuffer(text.encode(), np.uint8), np.ones(len(text.encode()), bool)
            stay[tb.ragged(own["start"].to_numpy(), (own["end"] - own["start"]).to_numpy())] = False
            kept.append(data[stay].tobytes())
            removed.append(len(data) - int(stay.sum()))
            spans.append(len(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["id", "kept", "n_removed", "n_spans"]
        )


def remove_repeats(docs: DataFrame, length: int = LENGTH, hot_regions: int = HOT_REGIONS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that lose text: ``id, kept binary, n_removed, n_spans``.

    A byte goes if it lies in a stretch of ``length`` bytes that also starts earlier:
    in a document with a smaller id, or further up in the same one.  Stretches are
    judged on the texts as given and never cross documents.  ``kept`` holds the
    other bytes in order; a cut can fall inside a character.  Documents that lose
    nothing, such as null and short ones and those without an id, are not in the
    result.  A repeated row counts once, and different texts need different ids.
    Other columns are not read.  An anchor in more than ``hot_regions``
    places is spread over many tasks, with the same result.
    """
    texts = docs.where(F.col(id_column).isNotNull() & (F.octet_length(text_column) >= length)).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    prints = keep(texts.select("id", F.octet_length("text").cast("long").alias("bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("print")), "text-prints")
    total = prints.agg(F.sum("bytes")).first()[0] or 0
    expected = 4 * total / length + 1
    owners = max(1, ceil(expected / ANCHORS_PER_OWNER))
    universe = 1 << min(62 - ceil(log2(owners + 1)), ceil(log2(expected / owners + 2)) + 10)
    columns = "sender long, ids binary, rows binary, places binary, messages array<struct<owner:long,n:long,code:binary,counts:binary>>"
    senders = keep(texts.mapInArrow(_fingerprints(length, owners, universe), columns), "anchors")
    messages = senders.select("sender", F.explode("messages").alias("m")).select("sender", "m.*")
    answers = messages.groupBy("owner").applyInPandas(_answers(hot_regions), "sender long, owner long, again binary, hot binary")
    answered = answers.groupBy("sender").agg(F.collect_list(F.struct("owner", "again", "hot")).alias("answers"))
    places = senders.join(answered, "sender").mapInArrow(_marked, "id long, places array<long>").groupBy("id").agg(F.collect_list("places").alias("places"))

    firsts = prints.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("print", "first")
    copies = keep(prints.join(firsts, "print").where("id > first").select("id", "bytes"), "later-copies")
    suspects = keep(texts.join(places.join(copies, "id", "left_anti"), "id").dropDuplicates(["id"]), "suspect-texts")
    owners = max(1, ceil(suspects.agg(F.sum(F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + F.size(p)))).first()[0] or 0) // REGIONS_PER_OWNER + 1)
    regions = suspects.mapInArrow(_regions(length, owners), "owner long, keys binary, ids binary, begins binary, sizes binary, anchors binary, places binary, text binary")
    spans = regions.groupBy("owner").applyInPandas(_repeats(length), "id long, start long, end long")
    per_text = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = suspects.select("id", "text").join(per_text, "id").mapInArrow(_cut, "id long, kept binary, n_removed long, n_spans long")
    gone = copies.select("id", F.lit(b"").alias("kept"), F.col("bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"))
    return cut.union(gone)


def document_repeats(spark, tables: str) -> DataFrame:
    """Every document with the size of its repeated passages and a digest of what stays."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    cut = remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_removed", "n_spans", F.sha2("kept", 256).alias("cut"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("cut", "whole").alias("kept_sha256"),
    )
