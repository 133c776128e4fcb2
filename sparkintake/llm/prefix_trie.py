"""Prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is built as a van Emde Boas tree is laid out.  Every sequence of turns
is cut at half the trie's depth and the part above the cut gets a name.  The upper
parts then form one trie, and the lower parts one trie below each name; all of
them are cut again at the same time.  After a number of steps that grows with the
logarithm of the depth, each part is a single turn, which is a node.  Equal parts
are merged at every step, so an opening that many conversations share soon is one
row.  Sums over subtrees go the other way: tries of one turn are joined in pairs,
and the totals of a lower trie are added to the path above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.llm.shared import keep

# Ids of conversations that end at one node are joined in pieces of this id range.
IDS_PER_PIECE = 256
TURN = "struct<content:string,chars:int>"


def _digest(text: Column) -> Column:
    return F.base64(F.unhex(F.sha2(text, 256)))


def conversation_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, turns, sequence)``: each conversation's turns in order, as digests and lengths, after a root without text.

    ``sequence`` is equal for conversations with equal turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", _digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("content"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", turn.alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["item"].dataType).alias("item")))
    ordered = F.transform(F.array_sort(F.collect_list("item")), lambda t: F.struct(t["content"].alias("content"), t["chars"].alias("chars")))
    root = F.array(F.struct(F.lit("").alias("content"), F.lit(0).alias("chars")))
    whole = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.concat(root, ordered).cast(f"array<{TURN}>").alias("turns"))
    return whole.withColumn("sequence", _digest(F.array_join("turns.content", "")))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per run of equal ``sequence``, of its pieces joined by commas; no more than a batch is held."""
    current, state = None, None
    for batch in batches:
        done = []
        for sequence, piece in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
            if sequence == current:
                state.update(b",")
            else:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = sequence, hashlib.sha256()
            state.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["sequence", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["sequence", "ends_sha256"])


def _ending_ids(conversations: DataFrame) -> DataFrame:
    """``(sequence, ends_sha256)``: the digest of the ids, in ascending order, of the conversations with that sequence.

    Ids are sorted and joined in pieces of bounded size, wherever Spark puts them;
    only the finished pieces of a sequence pass through one task, one after another.
    """
    pieces = conversations.groupBy("sequence", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids").mapInArrow(
        _hash_pieces, "sequence string, ends_sha256 string"
    )


def _cut(parts: DataFrame, half: int) -> DataFrame:
    """Cut every part of more than ``half`` turns after ``half`` of them, name the cuts and merge equal parts."""
    turns, size = F.col("turns"), F.size("turns")
    name = F.when(size >= half, _digest(F.concat("above", F.array_join(F.slice("turns.content", 1, half), ""))))
    named = parts.withColumn("cut", name)
    upper = F.struct(
        "start", "above", F.slice(turns, 1, half).alias("turns"), F.col("cut").alias("name"),
        "n_convs", "conv_id", F.when(size <= half, F.col("ends_sha256")).alias("ends_sha256"),
    )
    lower = F.when(size > half, F.struct(
        (F.col("start") + half).alias("start"), F.col("cut").alias("above"), F.slice(turns, half + 1, F.greatest(size - half, F.lit(1))).alias("turns"), "name",
        "n_convs", "conv_id", "ends_sha256",
    ))
    halves = named.select(F.explode(F.array_compact(F.array(upper, lower))).alias("part")).select("part.*")
    return halves.groupBy("start", "above", "turns", "name").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256")
    )


def _subtree_sums(nodes: DataFrame, columns: list[str], height: int) -> DataFrame:
    """``(name, *columns)``: each column of ``nodes`` summed over the node and all below it.

    At each step, tries of ``span`` levels are joined in pairs: what hangs below a
    node at the end of an upper trie is added to the path that leads to it there.
    """
    totals = nodes.select("name", "above", "level", *columns)
    paths = nodes.select("name", "above", "level", F.array("name").alias("path"))
    span = 1
    while span < height:
        cuts = paths.where(F.col("level") % (2 * span) == span)
        hanging = totals.where((F.col("level") - 1) % (2 * span) == span).groupBy(F.col("above").alias("name")).agg(*[F.sum(c).alias(c) for c in columns])
        grafts = hanging.join(cuts.select("name", "path"), "name").select(F.explode("path").alias("name"), *columns)
        added = grafts.groupBy("name").agg(*[F.sum(c).alias(f"{c}_below") for c in columns])
        totals = keep(totals.join(added, "name", "left").select(
            "name", "above", "level", *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in columns]
        ), "trie-totals")
        upper = cuts.select(F.col("name").alias("above"), F.col("above").alias("top"), F.col("path").alias("upper"))
        longer = paths.where(F.col("level") % (2 * span) == 0).join(upper, "above")
        paths = keep(longer.select("name", F.col("top").alias("above"), "level", F.concat("upper", "path").alias("path")), "trie-paths")
        span *= 2
    return totals.select("name", *columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, turn, role, text)``.

    A node stands for one opening: the first ``depth`` turns, equal in role and
    text, of ``n_convs`` conversations.  ``conv_id`` is the smallest of them,
    ``parent_conv_id`` that of the node one turn shorter (null for the root, at depth
    0).  ``n_children`` counts the openings one turn longer, ``n_leaves`` the nodes
    in the subtree that have none.  ``saved_tokens`` is what storing each turn once
    saves below and at the node, in characters.  ``ends_sha256`` is the digest of the
    comma-joined ids of the conversations that end there.

    Turns are ordered by ``turn``, null first; equal ones by their digest, and
    repeated rows count as turns.  A null role or text is an empty one.  Rows without
    ``conv_id`` are left out.  ``conversations(conv_id)`` adds conversations without
    turns.  Other columns are ignored; no conversations give no rows.

    A conversation is held as one row of about 50 bytes a turn, never its texts.
    """
    whole = keep(conversation_sequences(turns, conversations), "sequences")
    height = whole.agg(F.max(F.size("turns"))).first()[0] or 0
    parts = whole.groupBy("sequence", "turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).join(_ending_ids(whole), "sequence")
    parts = parts.select(F.lit(1).alias("start"), F.lit("").alias("above"), "turns", F.lit(None).cast("string").alias("name"), "n_convs", "conv_id", "ends_sha256")
    half = 1 << height.bit_length() >> 1
    while half:
        parts = _cut(parts, half)
        half >>= 1
    nodes = keep(parts.select("name", "above", F.col("start").alias("level"), F.col("turns")[0]["chars"].alias("chars"), "n_convs", "conv_id", "ends_sha256"), "trie-nodes")

    children = nodes.groupBy(F.col("above").alias("name")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = keep(nodes.join(children, "name", "left").join(parents, "above", "left").select(
        "name", "above", "level", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "ends_sha256",
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    ), "trie-links")
    sums = _subtree_sums(nodes, ["n_leaves", "saved_tokens"], height)
    return nodes.drop("n_leaves", "saved_tokens").join(sums, "name").select(
        "conv_id", (F.col("level") - 1).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
