"""The stages of the corpus pipeline on small made-up tables."""

import random

from corpus_pipeline import STAGES, pack, remove_copies, remove_near_copies, remove_passages
from sparkintake.llm.shared import keep


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    random.seed(8)
    text = {name: " ".join(f"{name}{random.randrange(10**6)}" for _ in range(40)) for name in "abcdef"}
    # Made-up rows: delivered twice (1), one id for two texts (2), without an id, and a negative id.
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "b"), (None, "d"), (None, "d"), (None, "a"), (4, "e"), (-1, "f"), (-1, "f")]
    docs = spark.createDataFrame([(i, text[t], len(text[t])) for i, t in rows], "doc_id long, text string, n_chars long")
    for stage in (remove_copies, remove_near_copies, remove_passages):
        docs = keep(stage(spark, docs, ""), "stage")
        assert sorted(r.text for r in docs.collect()) == sorted(text.values())


def test_passages_leave_no_halves_of_characters_and_clashing_columns_stay(spark):
    # The euro sign and the accents around the shared passage begin or end with the same bytes.
    random.seed(9)
    passage = " ".join(f"w{random.randrange(10**6)}" for _ in range(30))
    rows = [(1, f"a\u20ac{passage}\u00e9end"), (2, f"b\u20ad{passage}\u00e8end"), (3, "\ufffd stays"), (4, None)]
    docs = spark.createDataFrame([(i, t, 0, "r", "s", 7) for i, t in rows], "doc_id long, text string, n_chars int, repeated string, rest string, row_key int")
    found = {r.doc_id: r for r in remove_passages(spark, docs, "").collect()}
    assert found[1].text == rows[0][1] and found[3].text == "\ufffd stays" and found[4].text is None
    assert found[2].text.startswith("b") and found[2].text.endswith("end") and "\ufffd" not in found[2].text and passage not in found[2].text
    assert found[2].n_chars == len(found[2].text) and {(r.repeated, r.rest, r.row_key) for r in found.values()} == {("r", "s", 7)}


def test_pieces_of_rows_with_equal_ids_are_told_apart(spark):
    docs = spark.createDataFrame([(5, "one"), (5, "two words"), (None, "x"), (6, "y")], "doc_id long, text string")
    found = pack(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in found if r.start == 0) == ["5", "5", "6", "None"]
    assert len({r.corpus_row_key for r in found}) == 4


def test_empty_tables_pass_all_stages(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{scratch}/empty/labels.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, f"{scratch}/empty"), name)
        assert docs.count() == 0
