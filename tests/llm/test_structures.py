"""Prefix tries, Merkle manifests and vector graphs against plain Python versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkintake.llm import merkle, prefix_trie, vector_graph

TURNS = "conv_id long, turn int, role string, text string, name string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def trie_of(conversations):
    """All nodes as ``prefix_trie`` returns them, from ``{conv_id: [(role, text), ...]}``."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q != p and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves), saved, sha(ends)))
    return rows


def test_prefix_trie_equals_a_plain_trie(spark):
    # Chat turns made up for this test.
    conversations = {
        1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        2: [("user", "hi"), ("assistant", "hello")],
        3: [("user", "hi"), ("assistant", "hé")],
        7: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        300: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
        8: [("user", c) for c in "abcdefghijklmnopq"],
        9: [("user", c) for c in "abcdefghijklmnop"],
        10: [("", "")],
        11: [],
        12: [("user", "hi"), ("user", "hi")],
    }
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "hi", "x")]
    rows = [(c, None if i == 0 else i, r, t, n) for c, i, r, t, n in rows]
    turns = spark.createDataFrame(rows, TURNS).orderBy(F.desc("turn"))
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(11,), (1,)], "conv_id long"))
    assert {tuple(r) for r in found.collect()} == trie_of(conversations)


def test_prefix_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_ids_that_end_together_are_joined_in_order_across_pieces(spark):
    ids = [*range(0, 1200, 3), 100000]
    found = prefix_trie.prefix_trie(spark.createDataFrame([(c, 0, "user", "hi", "") for c in ids], TURNS)).where("depth = 1").first()
    assert (found.n_convs, found.ends_sha256) == (len(ids), sha(",".join(map(str, ids))))


DOCS = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def documents(spark, rows):
    return spark.createDataFrame([(i, "web", lang, None if text is None else len(text), text, "?") for i, lang, text in rows], DOCS)


def fold(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(doc_id, lang, text):
    return sha(*[encoded(v) for v in (doc_id, "web", lang, None if text is None else len(text), text)])


def test_manifest_root_and_changed_documents(spark):
    rows = [(i, "en", f"text {i}") for i in range(75)] + [(100, None, "né"), (101, "", None), (102, "de", "b"), (103, "de", "a")]
    manifest = merkle.build_manifest(documents(spark, rows))
    order = [None, "", "de", "en"]
    subroots = [fold([leaf(*r) for r in sorted(rows, key=lambda r: r[0]) if r[1] == lang]) for lang in order]
    assert manifest.root == fold(subroots)

    changed = [(i, lang, "TEXT" if i == 64 else text) for i, lang, text in rows if i != 100]
    found = {r.doc_id: r for r in merkle.check_documents(manifest, documents(spark, changed)).collect()}
    assert sorted(i for i, r in found.items() if not r.verified) == [64, 100]
    assert found[100].folded_root is None and found[64].folded_root not in (None, manifest.root)
    assert found[3].subroot == subroots[3] and found[3].leaf == leaf(*rows[3])
    english = [leaf(*r) for r in rows[:75]]
    runs = [sha(*english[i : i + 8]) for i in range(0, 75, 8)]
    assert found[74].beside == "".join([*english[72:74], runs[8], sha(*runs[:8]), *subroots[:3]])


@pytest.mark.parametrize("rows", [[(1, "en", "only")], [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, None, None)]])
def test_small_manifests_verify_unchanged_rows(spark, rows):
    docs = documents(spark, rows)
    manifest = merkle.build_manifest(docs)
    found = merkle.check_documents(manifest, docs).collect()
    assert len(found) == len(rows) and all(r.verified and r.root == manifest.root for r in found)
    assert (manifest.root == leaf(*rows[0])) == (len(rows) == 1)


def test_manifest_of_nothing(spark):
    docs = documents(spark, [])
    manifest = merkle.build_manifest(docs)
    assert manifest.root is None and merkle.check_documents(manifest, docs).count() == 0


VECTORS = "vec_id long, embedding array<float>, score string"


def test_nearest_vectors_of_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    odd = [(90, None), (91, []), (92, [0.0, 0.0]), (93, [1.0, None]), (94, [inf, 1.0]), (95, [nan, 1.0]), (None, [1.0, 1.0]), (96, [1.0, 1.0, 1.0])]
    copies = [(i, [2.0, 1.0]) for i in range(1, 60)]
    rows = [(i, v, "") for i, v in odd + copies + [(70, [3.0, 0.0]), (70, [3.0, 0.0]), (71, [-1.0, 0.0])]]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = vector_graph.nearest_vectors(vectors, vectors.where("vec_id in (5, 70, 92, 96)"), 4).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [
        (5, 1, 70, 6.0), (5, 2, 1, 5.0), (5, 3, 2, 5.0), (5, 4, 3, 5.0), (70, 1, 1, 6.0), (70, 2, 2, 6.0), (70, 3, 3, 6.0), (70, 4, 4, 6.0),
    ]
    assert vector_graph.nearest_vectors(vectors.limit(0), vectors, 4).count() == 0


def test_vector_graph_finds_most_neighbours_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 1500)
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 24))
    points = (centres[random.integers(0, 20, 4000)] + 0.6 * random.normal(size=(4000, 24))).astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist(), "") for i, p in enumerate(points)], VECTORS)
    found = vector_graph.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    products = points.astype(np.float64) @ points.T.astype(np.float64)
    np.fill_diagonal(products, -np.inf)
    best = {i: set(np.argsort(-products[i])[:10]) for i in range(0, 4000, 20)}
    assert len(found) == 2000
    assert sum(r.vec_id in best[r.query_id] for r in found) / len(found) >= 0.95
    assert all(abs(r.score - products[r.query_id, r.vec_id]) < 1e-9 for r in found)
