"""Duplicate detection against brute force on small made-up corpora."""

import random
from collections import Counter

import numpy as np
import pytest

from sparkintake.llm import exact_dedup
from sparkintake.llm.components import connected_components
from sparkintake.llm.exact_dedup import duplicate_groups, golomb_decode, golomb_encode
from sparkintake.llm.near_dedup import _only_marked, near_duplicates
from sparkintake.llm.repeated_spans import remove_repeats


@pytest.mark.parametrize("count", [0, 1, 7, 5000])
def test_golomb_code_round_trip(count):
    values = np.unique(np.random.default_rng(count).integers(0, 1 << 34, count, dtype=np.uint64))
    assert (golomb_decode(golomb_encode(values, 1 << 34), len(values)) == values).all()


def test_the_largest_id_of_equal_texts_stays(texts):
    rows = {1: "a", 2: "b", 3: "a", 4: None, 5: "", 6: "a ", 7: "a", 8: "x" * 100_000}
    found = {r.id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(texts(rows)).collect()}
    assert found == {
        1: (7, 3, False), 3: (7, 3, False), 7: (7, 3, True), 4: (5, 2, False), 5: (5, 2, True), 2: (2, 1, True), 6: (6, 1, True), 8: (8, 1, True),
    }


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, 5), (None, 3)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}


def _overlap(a: str, b: str, size: int) -> float:
    a, b = ({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} for w in (a.lower().split(), b.lower().split()))
    return len(a & b) / len(a | b)


def test_near_copies_are_linked_over_any_number_of_steps(texts):
    random.seed(5)
    rows, words = {}, [f"w{i}" for i in range(400)]
    for group in range(6):
        base = random.choices(words, k=120)
        for i in range(12):
            rows[group * 100 + i] = " ".join(base)
            base = base.copy()
            base[random.randrange(120)] = f"new{i}"
    rows |= {900: None, 901: "", 902: " \n", 903: "One two", 904: "one  TWO", 905: "one"}
    root = {i: i for i in rows}
    for i in sorted(rows):
        for j in sorted(rows):
            if j < i and (rows[i] or "").split() and (rows[j] or "").split() and _overlap(rows[i], rows[j], 5) >= 0.8:
                root = {k: min(root[i], root[j]) if r in (root[i], root[j]) else r for k, r in root.items()}
    found = {r.id: r.component_id for r in near_duplicates(texts(rows)).collect()}
    assert found == root


@pytest.mark.parametrize("hot_regions", [40_000, 1])
def test_repeated_bytes_match_brute_force(texts, hot_regions):
    random.seed(3)
    passages = ["".join(random.choices("abc dé", k=300)) for _ in range(3)]
    rows = {i: "".join(random.choice([random.choice(passages)[random.randrange(150) :], "x" * random.randint(0, 260), str(random.random()) * 3]) for _ in range(4)) for i in range(60)}
    rows |= {70: rows[2], 71: "ab" * 300, 72: None, 73: "", 74: "short"}
    seen, want = Counter(), {}
    for i in sorted(rows):
        data = (rows[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen[data[at : at + 100]]:
                gone[at : at + 100] = True
            seen[data[at : at + 100]] += 1
        if gone.any():
            want[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()), int(np.diff(gone.astype(int), prepend=0).clip(0).sum()))
    found = {r.id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(texts(rows), hot_regions=hot_regions).collect()}
    assert found == want


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven " * 9
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.id or 0, r.kept) for r in duplicate_groups(docs).collect()) == [(0, True), (1, False), (1, False), (2, True)]
    assert sorted((r.id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, True), (1, True), (1, True), (2, False)]
    assert [r.id for r in remove_repeats(docs).where("kept = X''").collect()] == [2]


def test_empty_tables(texts):
    for job in (duplicate_groups, near_duplicates, remove_repeats):
        assert job(texts({})).count() == 0


def test_marked_rows_all_pass_and_few_others_do(spark):
    rows = spark.range(-10_000, 10_000).selectExpr("id", "'x' as text")
    marks = rows.where("id % 40 = 0").select("id")
    passed = {r.id for r in _only_marked(rows, marks).collect()}
    assert set(range(-10_000, 10_000, 40)) <= passed and len(passed) < 600


@pytest.mark.parametrize("large_groups", [1, 4, 10_000])
def test_frequent_and_rare_texts_get_the_same_groups(texts, monkeypatch, large_groups):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", large_groups)
    rows = {i: "often" if i % 2 else f"text {i % 9}" for i in range(60)}
    rows |= {60: None, 61: "", 62: "once"}
    found = {r.id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(texts(rows)).collect()}
    same = {i: [j for j in rows if (rows[j] or "") == (rows[i] or "")] for i in rows}
    assert found == {i: (max(same[i]), len(same[i]), i == max(same[i])) for i in rows}
