"""Nearest vectors by inner product, found in robust-pruned graphs.

The distinct vectors are dealt to shards of bounded size, and each shard builds a
directed graph over its own.  A new vector looks for its neighbours with a greedy
search of the graph so far.  Of those found it links to the nearest, drops all that are
clearly nearer to that one than to itself, and goes on with the rest, so that its links
lead in different directions.  A query walks every shard's graph with a beam of the best
vectors seen, and the answers of all shards are merged.

Vectors get one more coordinate that makes them equally long.  The largest inner
product is then the smallest distance, which the pruning needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkintake.llm.shared import keep

SHARD = 16384
QUERY_BLOCK = 16384
LINKS = 40
BUILD_BEAM = 80
SEARCH_BEAM = 120
# Links are dropped where a kept one is nearer by this factor.
RELAXED = 1.2
# Vectors searched together, and graph nodes that each of them opens at a time.
BATCH = 512
OPENED = 4

GRAPH = "dim int, shard int, place int, embedding array<float>, ids array<bigint>, links array<int>"
FOUND = "query_id bigint, vec_id bigint, score double"


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors divided by the length of the longest one."""
    wide = vectors.astype(np.float64)
    return wide / np.sqrt(np.einsum("ij,ij->i", wide, wide).max())


def _equal_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 with one more coordinate, whose products are in the order of those of ``vectors``."""
    scaled = _scaled(vectors)
    return np.hstack([scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))[:, None]]).astype(np.float32)


def _beam_search(points: np.ndarray, links: np.ndarray, targets: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` points with the largest products found for each target, best first, and the products; -1 where fewer were met."""
    count = len(targets)
    found = np.full((count, beam), -1, np.int32)
    score = np.full((count, beam), -np.inf, np.float32)
    found[:, 0], score[:, 0] = 0, targets @ points[0]
    opened = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(points)), bool)
    seen[:, 0] = True
    going = np.arange(count)
    while len(going):
        closed = opened[going] | (found[going] < 0)
        best = np.argsort(closed, axis=1, kind="stable")[:, :OPENED]
        usable = ~np.take_along_axis(closed, best, 1)
        active = usable.any(1)
        going, best, usable = going[active], best[active], usable[active]
        if not len(going):
            break
        rows = going[:, None]
        opened[rows, best] = True
        near = np.where(usable[:, :, None], links[found[rows, best]], -1).reshape(len(going), -1)
        near.sort(axis=1)
        new = (near >= 0) & ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[np.broadcast_to(rows, near.shape)[new], near[new]] = True
        product = np.full(near.shape, -np.inf, np.float32)
        which = np.nonzero(new)
        product[which] = np.einsum("ij,ij->i", points[near[which]], targets[going[which[0]]])
        near[~new] = -1
        scores = np.hstack([score[going], product])
        top = np.argsort(-scores, axis=1)[:, :beam]
        score[going] = np.take_along_axis(scores, top, 1)
        found[going] = np.take_along_axis(np.hstack([found[going], near]), top, 1)
        opened[going] = np.take_along_axis(np.hstack([opened[going], np.zeros(near.shape, bool)]), top, 1)
    return found, score


def _prune(points: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` of each node's candidates ``near`` (-1: none) that are diverse, nearest first."""
    around = points[near]
    apart = 2 - 2 * np.einsum("nij,nj->ni", around, points[nodes])
    between = 2 - 2 * (around @ around.transpose(0, 2, 1))
    apart[(near < 0) | (near == nodes[:, None])] = np.inf
    links = np.full((len(nodes), LINKS), -1, np.int32)
    rows = np.arange(len(nodes))
    for slot in range(LINKS):
        nearest = apart.argmin(1)
        left = np.isfinite(apart[rows, nearest])
        if not left.any():
            break
        links[left, slot] = near[rows, nearest][left]
        apart[RELAXED**2 * between[rows, nearest] <= apart] = np.inf
        apart[rows, nearest] = np.inf
    return links


def _link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Add the reverse of the new links of ``nodes``; where a node has too many, they are pruned again."""
    targets = links[nodes].ravel()
    sources = np.repeat(nodes, LINKS)[targets >= 0]
    targets = targets[targets >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", points[sources], points[targets]), targets))
    sources, targets = sources[order], targets[order]
    hit, first, count = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, count)
    near = place < LINKS
    added = np.full((len(hit), min(int(count.max()), LINKS)), -1, np.int32)
    added[np.repeat(np.arange(len(hit)), count)[near], place[near]] = sources[near]
    for low in range(0, len(hit), BATCH):
        part = hit[low : low + BATCH]
        links[part] = _prune(points, part, np.hstack([links[part], added[low : low + BATCH]]))


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` links from each vector to others (-1: none); searches start at the first vector."""
    points = _equal_length(vectors)
    links = np.full((len(points), LINKS), -1, np.int32)
    done = min(len(points), 2 * BUILD_BEAM)
    first = np.arange(done)
    links[first] = _prune(points, first, np.tile(first, (done, 1)))
    while done < len(points):
        nodes = np.arange(done, min(len(points), done + min(done, BATCH)))
        near, _ = _beam_search(points, links, points[nodes], BUILD_BEAM)
        links[nodes] = _prune(points, nodes, near)
        _link_back(points, links, nodes)
        done += len(nodes)
    return links


def search_graph(vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row of targets, rows of vectors)``: about ``count`` vectors with the largest inner products, as the graph finds them."""
    points, targets = _scaled(vectors).astype(np.float32), _scaled(targets).astype(np.float32)
    for low in range(0, len(targets), BATCH):
        found, _ = _beam_search(points, links, targets[low : low + BATCH], max(SEARCH_BEAM, count))
        for i, row in enumerate(found[:, :count]):
            yield low + i, row[row >= 0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _graph_rows(table: pa.Table) -> pa.Table:
    table = table.take(pc.sort_indices(pc.list_element(table.column("ids"), 0)))
    links = pa.array(list(build_graph(_matrix(table.column("embedding")))), pa.list_(pa.int32()))
    return table.append_column("place", pa.array(np.arange(len(table), dtype=np.int32))).append_column("links", links).select(
        ["dim", "shard", "place", "embedding", "ids", "links"]
    )


def _searcher(count: int):
    def search(graph: pa.Table, queries: pa.Table) -> pa.Table:
        rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(graph) and len(queries):
            graph = graph.sort_by("place")
            vectors, targets = _matrix(graph.column("embedding")), _matrix(queries.column("embedding"))
            ids, asked = graph.column("ids").combine_chunks(), queries.column("query_id").to_numpy()
            offsets, members = ids.offsets.to_numpy(), ids.values.to_numpy()
            for i, near in search_graph(vectors, _matrix(graph.column("links")), targets, count + 1):
                score = np.einsum("ij,j->i", vectors[near].astype(np.float64), targets[i].astype(np.float64))
                copies = offsets[near + 1] - offsets[near]
                named = np.concatenate([members[offsets[n] : offsets[n + 1]] for n in near])
                score = np.repeat(score, copies)
                other = named != asked[i]
                best = np.lexsort((named[other], -score[other]))[:count]
                rows.append((np.full(len(best), asked[i]), named[other][best], score[other][best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)``, one row for each id, without vectors that are null, empty, zero or not finite.

    Of an id with several vectors the smallest one counts.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & whole).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def vector_graph(vectors: DataFrame, count: int) -> DataFrame:
    """The graphs of all shards, for searches of the ``count`` nearest.

    Equal vectors are one node, with the ``count + 1`` smallest of their ids: no answer needs more.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    named = vectors.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= count + 1)
    nodes = keep(named.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = -(-nodes.count() // SHARD) or 1
    dealt = nodes.select(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"), "embedding", "ids")
    return keep(dealt.groupBy("dim", "shard").applyInArrow(_graph_rows, GRAPH), "vector-graph")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` vectors found with the largest inner product with each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a query never finds its
    own id.  Ranks start at 1, ties go to the smaller id, and ``score`` is the product of
    the given vectors in double precision.  Fewer vectors than ``count`` are all found
    where the graph reaches them.  Vectors are held in single precision.  Those that are null, empty, zero or not finite, and
    rows without an id, take no part; vectors meet only others of their length.  No
    usable vector or query gives no rows.
    """
    graph = vector_graph(usable_vectors(vectors), count)
    asked = keep(usable_vectors(queries).select(F.size("embedding").alias("dim"), F.col("vec_id").alias("query_id"), "embedding"), "vector-queries")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    shards = graph.select("dim", "shard").distinct().toDF("dim", "shard")
    left = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).join(shards, "dim")
    keys = ["dim", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_searcher(count), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def document_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of ``embeddings``, among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
