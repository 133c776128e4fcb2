"""Merkle manifest of a document table: one hash for all of it, and a proof for each document.

Each document is a leaf.  The leaves of a language, in the order of their ids, are
hashed in runs of eight; the hashes of the runs are again hashed in runs of eight,
until one is left.  These subroots, in the order of their languages, are hashed into
one root in the same way.

The manifest keeps every run as a row that names the run above it.  To check a
document, a recursive query starts from the hash that its row has now and climbs from
run to run, putting each result in its place among the stored hashes beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkintake.llm.shared import keep

WIDTH = 8
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree of subroots; the trees of the languages count from 0.
TOP = -1
NO_RUN = "struct<run:struct<tree:bigint,level:bigint,number:bigint>,slot:bigint>"

# The leaves of one run climb together: ``folded`` has a hash for each, ``slots`` its place in the next run.
CLIMB = f"""
WITH RECURSIVE climb (start, level, run, slots, folded, hashes, slot) AS (
    SELECT run, 0, run, documents.slot, documents.now, '', 0L FROM {{starts}}
    UNION ALL
    SELECT start, level + 1, above.up.run, array_repeat(above.up.slot, size(folded)),
           zip_with(folded, slots, (hash, place) -> sha2(overlay(above.hashes PLACING hash FROM int(place * {DIGEST} + 1)), 256)),
           above.hashes, slots[0]
    FROM climb JOIN {{runs}} above ON above.run = climb.run
)
SELECT * FROM climb LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """``leaves(doc_id, id_key, copy, leaf, subroot, up)``, ``runs(run, hashes, up)`` and the ``root`` over them (null without documents)."""

    leaves: DataFrame
    runs: DataFrame
    root: str | None


def leaf_hash(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: list[str], order: list[str], label: str) -> DataFrame:
    """``rows`` with ``place``, from 0 in the given order among rows with equal ``group``, and ``n``, the number of these.

    All rows are sorted together, so that a large group is spread over many tasks; only
    the sizes of its pieces are added up.  Group columns must not be null.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    keys = [F.col(c) for c in group + order]
    rows = keep(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({"_part": F.spark_partition_id(), "_row": row}), label)
    pieces = rows.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    same = Window.partitionBy(*group)
    before = F.sum("_size").over(same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(*group, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_size").over(same).alias("n"))
    return rows.join(pieces, group + ["_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _above(tree: Column, level: int, number: Column, n: Column, trees: int) -> Column:
    """The run that holds node ``number`` of the ``n`` nodes of a level, and its slot there; null for the root."""

    def link(tree: Column, level: int, number: Column) -> Column:
        run = F.struct(tree.alias("tree"), F.lit(level).cast("long").alias("level"), F.floor(number / WIDTH).alias("number"))
        return F.struct(run.alias("run"), (number % WIDTH).alias("slot"))

    top = F.when((tree >= 0) & F.lit(trees > 1), link(F.lit(TOP).cast("long"), 1, tree))
    return F.when(n > 1, link(tree, level + 1, number)).otherwise(top).cast(NO_RUN)


def _hash_runs(nodes: DataFrame, trees: int) -> tuple[DataFrame | None, DataFrame]:
    """All runs above ``nodes(tree, place, n, digest)``, and the one digest ``(tree, digest)`` that each tree comes to."""
    runs, tops, level = None, nodes.where("n = 1").select("tree", "digest"), 0
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level, most = level + 1, -(-most // WIDTH)
        hashes = F.array_join(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"], "")
        run = nodes.where("n > 1").groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place"), F.ceil(F.col("n") / WIDTH).alias("n")).agg(hashes.alias("hashes"))
        run = keep(run, "merkle-runs")
        nodes = run.select("tree", "place", "n", F.sha2("hashes", 256).alias("digest"))
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))
        name = F.struct("tree", F.lit(level).cast("long").alias("level"), F.col("place").alias("number"))
        linked = run.select(name.alias("run"), "hashes", _above(F.col("tree"), level, F.col("place"), F.col("n"), trees).alias("up"))
        runs = linked if runs is None else runs.unionByName(linked)
    return runs, tops


def _leaves(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang_key, leaf, id_key, copy)``; ``copy`` tells rows with one id apart, in the order of their language and hash."""
    lang = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = docs.select("doc_id", lang.alias("lang_key"), leaf_hash().alias("leaf"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"))
    return numbered(rows, ["id_key"], ["lang_key", "leaf"], "merkle-leaves").withColumnRenamed("place", "copy").drop("n")


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs(doc_id, source, lang, n_chars, text)``; other columns are not covered.

    A null is a value of its own, also as a language, which comes first; languages are
    ordered by their bytes.  Repeated rows are leaves of their own.  Rows without
    ``doc_id`` come first in their language.  An empty table has no root.
    """
    leaves = numbered(_leaves(docs), ["lang_key"], ["doc_id", "leaf"], "merkle-order")
    langs = keep(numbered(leaves.select("lang_key").distinct().withColumn("all", F.lit(0)), ["all"], ["lang_key"], "merkle-languages").select("lang_key", F.col("place").alias("tree")), "merkle-trees")
    trees = langs.count()
    leaves = keep(leaves.join(langs, "lang_key").select("doc_id", "id_key", "copy", "leaf", "tree", "place", "n"), "merkle-leaves")
    runs, subroots = _hash_runs(leaves.select("tree", "place", "n", F.col("leaf").alias("digest")), trees)
    subroots = keep(subroots, "merkle-subroots")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("n"), "digest")
    top_runs, root = _hash_runs(top, trees)
    found = [r for r in (runs, top_runs) if r is not None]
    none = docs.sparkSession.createDataFrame([], f"run struct<tree:bigint,level:bigint,number:bigint>, hashes string, up {NO_RUN}")
    all_runs = found[0].unionByName(found[-1]) if len(found) == 2 else (found or [none])[0]
    row = root.first()
    return Manifest(
        leaves.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
            "doc_id", "id_key", "copy", "leaf", "subroot", _above(F.col("tree"), 0, F.col("place"), F.col("n"), trees).alias("up")
        ),
        keep(all_runs, "merkle-manifest"),
        row["digest"] if row else None,
    )


def check_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """One row per document of the manifest, checked against what ``docs`` holds now.

    ``beside`` is the document's proof: the hashes beside its path, from the leaf's run
    to the root.  ``folded_root`` is the root that the document's present row gives with
    them, and ``verified`` tells whether it is the manifest's.  A document that is gone
    has no folded root and is not verified; one that the manifest lacks has no row.
    """
    now = _leaves(docs).select("id_key", "copy", F.col("leaf").alias("now"))
    document = F.struct("doc_id", "leaf", "subroot", F.col("up.slot").alias("slot"), "now")
    starts = manifest.leaves.join(now, ["id_key", "copy"], "left").groupBy(F.col("up.run").alias("run")).agg(F.collect_list(document).alias("documents"))
    starts = keep(starts, "merkle-starts")

    def beside(hashes: Column, slot: Column) -> Column:
        return F.overlay(hashes, F.lit(""), (slot * DIGEST + 1).cast("int"), F.lit(DIGEST))

    climb = docs.sparkSession.sql(CLIMB, starts=starts, runs=manifest.runs)
    higher = F.when(F.col("level") > 1, F.struct("level", beside(F.col("hashes"), F.col("slot")).alias("beside")))
    paths = climb.groupBy("start").agg(
        F.max(F.when(F.col("level") == 1, F.col("hashes"))).alias("hashes"),
        F.array_join(F.array_sort(F.collect_list(higher))["beside"], "").alias("higher"),
        F.max_by("folded", "level").alias("folded"),
    )
    found = starts.join(paths, F.col("run").eqNullSafe(F.col("start"))).select(F.posexplode("documents").alias("i", "document"), "hashes", "higher", "folded")
    proof = F.concat(F.coalesce(beside(F.col("hashes"), F.col("document.slot")), F.lit("")), "higher")
    return found.select(
        "document.doc_id", "document.leaf", "document.subroot", F.lit(manifest.root).cast("string").alias("root"), proof.alias("beside"), F.get("folded", F.col("i")).alias("folded_root")
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
