"""Models and rules on texts: held-out accuracy, exact counts and hand-made cases."""

import math
from collections import Counter

import numpy as np
import pytest

from sparkintake.llm.language_id import best_path, document_languages, fit_languages, label_spans
from sparkintake.llm import ngram_scores
from sparkintake.llm.ngram_scores import PairFilter, score_texts
from sparkintake.llm.quality_rules import judge_quality
from sparkintake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, set_thresholds, train
from sparkintake.llm.toxicity import word_buckets
from sparkintake.llm import textbytes as tb
from sparkintake.llm.url_filter import judge_urls, page_links


def test_best_path_pays_for_every_switch():
    scores = np.array([[0.0, -9], [-5, 0], [0, -8], [-5, 0], [-5, 0], [-5, 0]])
    assert best_path(scores, np.array([0, 6]), 7.0).tolist() == [0, 0, 0, 1, 1, 1]
    assert best_path(scores, np.array([0, 2, 2, 6]), 100.0).tolist() == [0, 0, 1, 1, 1, 1]


def test_languages_of_held_out_documents(spark, small_dir, documents):
    want = {r.doc_id: r.lang for r in documents.collect()}
    held = [r for r in document_languages(spark, small_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == want[r.doc_id] for r in held]) > 0.9


def test_scripts_and_texts_without_letters(spark, texts):
    # Made-up samples, long enough to learn letters from.
    known = spark.createDataFrame([(1, "the house and the garden " * 20, "en"), (2, "это дом и сад " * 20, "ru"), (3, None, "en"), (4, "x", None)], "id long, text string, lang string")
    model = fit_languages(known)
    found = {r.id: r for r in label_spans(texts({1: "the garden это сад и дом и сад", 2: None, 3: "12 !?", 4: "שלום"}), model).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "ru"] and found[1].lang_pred == "ru"
    assert (found[2].lang_pred, found[2].score, found[3].lang_pred) == ("und", 0, "und")
    assert found[4].lang_pred in ("en", "ru")


@pytest.fixture(scope="module")
def toxicity_model():
    random = np.random.default_rng(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [" ".join(random.choice(words, 60)) + (" you blockhead" if i % 5 == 0 else "") for i in range(600)]
    buckets = [word_buckets(np.frombuffer(r.encode(), np.uint8), np.array([0, len(r)]))[0] for r in rows]
    return train(buckets, np.array([i % 5 == 0 for i in range(600)], np.float32))


def test_a_learned_insult_is_found_anywhere_in_a_text(texts, toxicity_model):
    docs = texts({1: "wab " * 5000 + "blockhead", 2: "wab " * 5000, 3: None, 4: ""})
    found = {r.id: r.score for r in score_toxicity(docs, toxicity_model).collect()}
    assert found[1] > 0.5 and max(found[i] for i in (2, 3, 4)) < 0.3
    kept = drop_toxic(docs, toxicity_model, language_column="owner")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_a_small_language_gets_its_own_threshold(spark):
    random = np.random.default_rng(6)
    # Made-up texts; one in 20 is Spanish, and every sixth has the insult.
    rows = [(i, " ".join(random.choice(["wa", "wb", "wc", "wd"], 8)) + " blockhead" * (i % 6 == 0), "es" if i % 20 < 1 else "en", int(i % 6 == 0)) for i in range(6000)]
    texts = spark.createDataFrame(rows, "id long, text string, lang string, toxic int")
    model = fit_toxicity(texts, sample_rows=600)
    set_thresholds(model, texts)
    assert set(model.thresholds) == {"en", "es"}
    assert sorted(r.id for r in drop_toxic(texts, model).collect()) == [i for i in range(6000) if i % 6]


def test_base_scores_are_exact(spark):
    rows = [(1, "The cat sat", True), (2, "the CAT ran\x0baway", True), (3, "a cat", False), (4, None, True), (5, "the cat sat", None)]
    found = {r.id: r for r in score_texts(spark.createDataFrame(rows, "id long, text string, learn boolean")).collect()}
    counts = Counter("the cat sat . the cat ran away . .".split())
    known, distinct = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        tokens = [*(text or "").lower().split(), "."]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), known)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[t] + 1) / (known + distinct + 1)) for t in tokens))
    assert found[5].score > found[5].base_score


@pytest.mark.parametrize("size", [10_000, 2_000_000])
def test_few_unseen_pairs_are_found_in_a_filter_of_any_size(size):
    random = np.random.default_rng(size)
    pairs, counts = random.integers(0, 1 << 60, size, dtype=np.uint64), random.geometric(0.5, size)
    known = PairFilter(pairs, counts)
    assert np.mean(known.reached(pairs) != np.frexp(counts)[1]) < 0.01
    assert np.mean(known.reached(random.integers(0, 1 << 60, 100_000, dtype=np.uint64)) > 0) < 0.01


@pytest.mark.parametrize("filter_bytes", [0, 32 << 20])
@pytest.mark.parametrize("words_per_owner", [5, 2_000_000])
def test_scores_mix_in_the_counts_of_pairs(spark, monkeypatch, words_per_owner, filter_bytes):
    monkeypatch.setattr(ngram_scores, "WORDS_PER_OWNER", words_per_owner)
    monkeypatch.setattr(ngram_scores, "FILTER_BYTES", filter_bytes)
    rows = [(i, " ".join(f"w{(i * k) % 11}" for k in range(30)), i % 4 > 0) for i in range(40)]
    found = {r.id: r.score for r in score_texts(spark.createDataFrame(rows, "id long, text string, learn boolean")).collect()}
    tokens = {i: [".", *text.split(), "."] for i, text, _ in rows}
    words = Counter(t for i, _, learn in rows if learn for t in tokens[i][1:])
    pairs = Counter(p for i, _, learn in rows if learn for p in zip(tokens[i], tokens[i][1:]))
    known, right = sum(words.values()) + len(words) + 1, 0
    for i, own in tokens.items():
        joint = [1 << pairs[p].bit_length() >> 1 for p in zip(own, own[1:])]
        want = sum(math.log10(0.1 * min(1, j / max(1, words[a])) + 0.9 * (words[b] + 1) / known) for j, a, b in zip(joint, own, own[1:]))
        right += math.isclose(found[i], want)
    assert right >= 36  # the filter may take a few unseen pairs for seen ones


def test_blocks_send_their_pairs_once_for_a_filter_in_parts(spark, monkeypatch):
    sent, send = [], ngram_scores._pair_messages
    monkeypatch.setattr(ngram_scores, "FILTER_BYTES", 0)
    monkeypatch.setattr(ngram_scores, "_pair_messages", lambda *a: sent.append(a) or send(*a))
    rows = [(1, "a b a b", True), (2, "a b c", False), (3, "c d", False)]
    found = {r.id: r for r in score_texts(spark.createDataFrame(rows, "id long, text string, learn boolean")).collect()}
    assert len(sent) == 1
    assert found[1].score > found[1].base_score and found[3].score < found[3].base_score


def test_quality_counts(texts):
    text = "the a b c a b c x\n the a b c a b c x \nthe a b c a b c x\n##\n\n"
    found = {r.id: r for r in judge_quality(texts({1: text, 2: None, 3: "of the people and " + " ".join(f"word{i}" for i in range(60)), 4: " \n"})).collect()}
    assert (found[1].n_words, found[1].word_chars, found[1].n_symbols, found[1].n_dup_lines, found[1].n_repeat_words) == (25, 32, 2, 1, 24)
    assert (found[2].n_words, found[2].kept, found[4].n_words, found[3].kept) == (0, False, 0, True)


def test_stop_words_are_asked_for_only_where_a_language_has_a_list(spark):
    text = " ".join(f"слово{i}" for i in range(60))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, None)]
    assert {r.id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()} == {1: True, 2: False, 3: False}


def test_longest_rule_wins_and_aliases_inherit(spark):
    link = '<html><head><link rel="canonical" href="{}"></head></html>'
    pages = spark.createDataFrame([
        (1, "http://a.example.com/en/x?q", None), (2, "https://WWW.example.com/en/x", ""), (3, "http://b.net/es/1", None),
        (4, "http://c.org/1", link.format("http://b.net/es/1")), (5, "http://d.org/", link.format("http://c.org/1#top")),
        (6, "http://e.org/", link.format("http://b.net/fr/2")), (7, "http://e.org/2", None), (8, None, None), (9, "no scheme", None),
        (10, "http://f.org/", link.format("http://shop.com/x")), (11, "http://shop.com/x", None), (12, "http://g.org/", '<meta http-equiv="refresh" content="0; url=http://b.net/es/1">'),
    ], "page_id long, url string, html string")
    found = {r.id: (r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == {
        1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("net/es/", "block"), 4: (None, "block"), 5: (None, "block"),
        6: (None, "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow"), 11: ("com/", "allow"), 12: (None, "block"),
    }


def test_rules_fit_aliases_that_are_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", None), (2, "http://b.org/", None), (3, "http://c.org", None)], "page_id long, url string, html string")
    links = spark.createDataFrame([("a.org/", "x.net/es/1"), ("b.org/", "x.net/fr/1"), ("x.net/fr/1", "shop.com/"), ("c.org", "x.net")], "src string, dst string")
    assert {r.id: r.verdict for r in judge_urls(pages, links).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_links_are_resolved_against_the_page(spark):
    targets = {
        "//B.net/es/1?q": "b.net/es/1?q", "/x/./y/../z": "a.org/x/z", "other": "a.org/d/e/other", "../up/": "a.org/d/up/", "../../..": "a.org/", "?q=http://c.org/": "a.org/d/e/f?q=http://c.org/",
        "g?next=http://c.org/": "a.org/d/e/g?next=http://c.org/", "#top": "a.org/d/e/f?7", "HTTPS://c.org/1#x": "c.org/1", "mailto:x@c.org": None,
    }
    rows = [(f"http://a.org/d/e/f?{i}", f'<link rel="canonical" href="{t}">') for i, t in enumerate(targets)] + [("http://d.org", '<link rel=canonical href=x>')]
    found = [(r.src, r.dst) for r in page_links(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()]
    assert sorted(found) == sorted([(f"a.org/d/e/f?{i}", t) for i, t in enumerate(targets.values()) if t] + [("d.org", "d.org/x")])


def test_pages_that_differ_in_their_query_are_judged_apart(spark):
    pages = [(1, "http://shop.org/item?id=1", '<link rel="canonical" href="http://b.net/es/1?x=/">'), (2, "http://shop.org/item?id=2", ""), (3, "http://shop.org/item?id=1#top", None)]
    found = {r.id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "allow", 3: "block"}


def test_tables_without_rows_or_labels(spark, texts):
    docs, empty = texts({1: "some text", 2: None}), texts({})
    unlabelled = spark.createDataFrame([(1, "some text", None, None)], "id long, text string, lang string, toxic int")
    for learned in (unlabelled, unlabelled.limit(0)):
        languages, toxicity = fit_languages(learned), fit_toxicity(learned)
        set_thresholds(toxicity, learned)
        assert {(r.id, r.lang_pred, r.score, len(r.spans)) for r in label_spans(docs, languages).collect()} == {(1, "und", 0, 0), (2, "und", 0, 0)}
        assert {tuple(r) for r in score_toxicity(docs, toxicity).collect()} == {(1, 0.0), (2, 0.0)}
        assert drop_toxic(docs, toxicity, language_column="owner").count() == 2
        assert label_spans(empty, languages).count() == score_toxicity(empty, toxicity).count() == 0
    assert judge_quality(empty).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert score_texts(spark.createDataFrame([], "id long, text string, learn boolean")).count() == 0
