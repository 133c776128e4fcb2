"""From raw documents to packed training sequences, in stages that each read the last one's table.

An empty table passes through all stages.  A null text counts as empty, and of several
empty texts one stays.  Without toxicity labels no document is rejected.  Repeated and
missing ids are kept apart, and further columns of the documents stay until the last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.llm.exact_dedup import duplicate_groups
from sparkintake.llm.near_dedup import near_duplicates
from sparkintake.llm.packing import pack_texts
from sparkintake.llm.repeated_spans import remove_repeats
from sparkintake.llm.shared import keep
from sparkintake.llm.toxicity import drop_toxic, fit_toxicity, labelled_texts, set_thresholds


# The column that tells rows apart between stages.
ROW_KEY = "corpus_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``ROW_KEY`` that no two rows share; tables that have one are returned as they are.

    It is the document's id, or a negative number for rows whose id is missing,
    negative or repeated.  The table is written, so that the keys stay the same.
    """
    if ROW_KEY in docs.columns:
        return docs
    repeated = keep(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("corpus_rows")).where("corpus_rows > 1"), "repeated-ids")
    key = F.when(F.col("corpus_rows").isNull() & (F.col("doc_id") >= 0), F.col("doc_id").cast("long")).otherwise(-1 - F.monotonically_increasing_id())
    return keep(docs.join(repeated, "doc_id", "left").select(*docs.columns, key.alias(ROW_KEY)), "numbered")


def _whole_characters(text: Column) -> Column:
    """UTF-8 text without the bytes that are left of characters cut in two.

    Those first become replacement characters, which then go; the text's own ones are
    marked meanwhile, by two codes that stand for no character.
    """
    own, mark = F.lit("\ufffd"), F.lit("\ufdd0\ufdd1")
    valid = F.make_valid_utf8(F.replace(text.cast("string"), own, mark))
    return F.replace(F.replace(valid, own, F.lit("")), mark, own)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the ``labels`` table does not reject."""
    texts = labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    model = fit_toxicity(texts)
    set_thresholds(model, texts)
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, also where ids are missing or repeated."""
    docs = with_row_keys(docs)
    dropped = duplicate_groups(docs, ROW_KEY).where("not kept").select(F.col("id").alias(ROW_KEY))
    return docs.join(dropped, ROW_KEY, "left_anti").select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    docs = with_row_keys(docs)
    dropped = near_duplicates(docs, id_column=ROW_KEY).where("not kept").select(F.col("id").alias(ROW_KEY))
    return docs.join(dropped, ROW_KEY, "left_anti").select(docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes and more that stand earlier in the corpus."""
    docs = with_row_keys(docs)
    cut = remove_repeats(docs, id_column=ROW_KEY).select(F.col("id").alias(ROW_KEY), _whole_characters(F.col("kept")).alias("corpus_rest"))
    rest = F.col("corpus_rest")
    changed = {"text": F.coalesce(rest, "text"), "n_chars": F.when(rest.isNull(), F.col("n_chars")).otherwise(F.length(rest))}
    return docs.join(cut, ROW_KEY, "left").withColumns(changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document's tokens in training sequences.

    ``ROW_KEY`` tells apart the pieces of documents whose ids are missing or repeated.
    """
    docs = with_row_keys(docs)
    pieces = pack_texts(docs, id_column=ROW_KEY).withColumnRenamed("id", ROW_KEY)
    renumbered = docs.where(F.col(ROW_KEY) < 0).select(ROW_KEY, F.col("doc_id").alias("own_id"))
    own_id = F.when(F.col(ROW_KEY) < 0, F.col("own_id")).otherwise(F.col(ROW_KEY))
    return pieces.join(renumbered, ROW_KEY, "left").select(own_id.alias("doc_id"), *pieces.columns)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("repeated_passages", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
