"""Operators on raw records: ``(file_path, pos, value)`` rows.

``pos`` orders records within a file (gaps allowed).  Rows equal in
``file_path`` and ``pos`` are copies of one record.

Header and footer stripping needs the first or last *n* records of every
file.  A window over a whole file would send that file to one task, and one
delivery may hold a large share of all rows.  Instead the rank filter uses a
literal limit, which lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle: each map task forwards at most *n* rows per file.  A single
header or footer record needs no ranks, only each file's first and last
position.  The result is one small row per file (the cut positions and header
text).  It is written to the shared folder before it is joined back on
``file_path``, so the planner knows its size: records are shuffled only when
there are too many files to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkintake.functions.text import (
    cleanse,
    first_match,
    full_match,
    normalize_field,
    normalize_fields,
    plain_path,
    slice_layout,
    split_keep_empty,
)
from sparkintake.sinks.shared import keep


def drop_empty(records: DataFrame) -> DataFrame:
    """Drop zero-length records."""
    return records.where(F.length("value") > 0)


def match_files(records: DataFrame, pattern: str, path_col: str = "file_path") -> DataFrame:
    """Keep records of files whose path, without scheme and host, fully matches ``pattern``."""
    return records.where(full_match(plain_path(F.col(path_col)), pattern))


def _edge_rows(records: DataFrame, n: int | Column, top: int, ascending: bool) -> DataFrame:
    """Records among the ``n`` smallest (or greatest) distinct positions of their file.

    ``n`` is a count or a per-record column bounded by ``top``.  The literal
    ``top`` limit comes first so Spark can apply it on the map side.
    """
    order = F.col("pos").asc() if ascending else F.col("pos").desc()
    w = Window.partitionBy("file_path").orderBy(order)
    per_file = not isinstance(n, int)
    src = records.withColumn("_n", n) if per_file else records
    ranked = src.select(
        "file_path", "pos", "value", *(["_n"] if per_file else []), F.dense_rank().over(w).alias("_rank")
    )
    limited = ranked.where(F.col("_rank") <= F.lit(top))
    return limited.where(F.col("_rank") <= F.col("_n")) if per_file else limited


def _counted(n: int | Column) -> Column:
    """The position of records in files that have ``n`` header or footer records at all."""
    return F.col("pos") if isinstance(n, int) else F.when(n > 0, F.col("pos"))


def file_edges(
    records: DataFrame,
    header: int | Column = 0,
    footer: int | Column = 0,
    max_header: int | None = None,
    max_footer: int | None = None,
    with_header_text: bool = False,
) -> DataFrame | None:
    """One row per file: ``head_cut``, ``tail_cut`` and optionally ``header_lines``.

    ``head_cut`` is the position of the last header record and ``tail_cut``
    the position of the first footer record (NULL when the file has none).
    ``header`` and ``footer`` are counts, or columns over ``records`` giving
    a per-file count bounded by ``max_header``/``max_footer``.  Returns None
    when nothing is stripped.
    """
    top_h = header if isinstance(header, int) else (max_header or 0)
    top_f = footer if isinstance(footer, int) else (max_footer or 0)
    if max(top_h, top_f) == 1 and not with_header_text:
        cuts = []
        if top_h:
            cuts.append(F.min(_counted(header)).alias("head_cut"))
        if top_f:
            cuts.append(F.max(_counted(footer)).alias("tail_cut"))
        return records.groupBy("file_path").agg(*cuts)
    files = None
    if top_h > 0:
        aggs = [F.max("pos").alias("head_cut")]
        if with_header_text:
            ordered = F.array_sort(F.collect_set(F.struct("pos", "value")))
            aggs.append(F.transform(ordered, lambda x: x["value"]).alias("header_lines"))
        files = _edge_rows(records, header, top_h, ascending=True).groupBy("file_path").agg(*aggs)
    if top_f > 0:
        tails = _edge_rows(records, footer, top_f, ascending=False).groupBy("file_path").agg(
            F.min("pos").alias("tail_cut")
        )
        files = tails if files is None else files.join(tails, "file_path", "full")
    return files


def apply_edges(records: DataFrame, edges: DataFrame | None) -> DataFrame:
    """Drop records at or before ``head_cut`` and at or after ``tail_cut``.

    Other columns of ``edges`` (per-file values such as header tags) are
    carried onto every kept record.  Writes ``edges`` to the shared folder.
    """
    if edges is None:
        return records
    joined = records.join(keep(edges, "file-edges"), "file_path", "left")
    inside = F.lit(True)
    if "head_cut" in edges.columns:
        inside = inside & (F.col("head_cut").isNull() | (F.col("pos") > F.col("head_cut")))
    if "tail_cut" in edges.columns:
        inside = inside & (F.col("tail_cut").isNull() | (F.col("pos") < F.col("tail_cut")))
    return joined.where(inside).drop("head_cut", "tail_cut")


def strip_header_footer(
    records: DataFrame,
    header: int | Column = 0,
    footer: int | Column = 0,
    max_header: int | None = None,
    max_footer: int | None = None,
    header_text: bool = False,
) -> DataFrame:
    """Drop the first ``header`` and last ``footer`` records of every file.

    Counting is in ``pos`` order, after zero-length records have been
    removed by the caller.  With ``header_text`` the result also carries
    ``header_lines``: the stripped header records of the file, in order.
    """
    edges = file_edges(records, header, footer, max_header, max_footer, header_text)
    return apply_edges(records, edges)


def select_record_type(records: DataFrame, pattern: str | None) -> DataFrame:
    """Keep records the regex matches and replace each by its first match."""
    if not pattern:
        return records
    matched = first_match(F.col("value"), pattern)
    return records.withColumn("value", matched).where(F.col("value").isNotNull())


def cleanse_records(records: DataFrame, cleanse_regex: str | None) -> DataFrame:
    """Delete every match of ``cleanse_regex`` from each record."""
    if not cleanse_regex:
        return records
    return records.withColumn("value", cleanse(F.col("value"), cleanse_regex))


SPLIT = "split_fields"


def split_fields(records: DataFrame, delimiter_regex: str) -> DataFrame:
    """Add ``field_count`` and the raw ``split_fields`` (not yet normalised).

    Quotes do not protect delimiters; empty and trailing empty fields are
    kept.  Consumers normalise only the fields they bind
    (:func:`field_at`), which keeps the work in generated code.
    """
    raw = split_keep_empty(F.col("value"), delimiter_regex)
    return records.withColumn(SPLIT, raw).withColumn("field_count", F.size(SPLIT).cast("int"))


def field_at(i: int) -> Column:
    """The normalised field ``i`` (0-based) of ``split_fields``; NULL when missing."""
    return normalize_field(F.get(F.col(SPLIT), i))


def normalized_split() -> Column:
    """All fields of ``split_fields``, normalised (an array operation; use on few rows)."""
    return normalize_fields(F.col(SPLIT))


def split_delimited(records: DataFrame, delimiter_regex: str) -> DataFrame:
    """Add ``field_count`` and normalised ``fields`` split on a regex."""
    out = split_fields(records, delimiter_regex)
    return out.withColumn("fields", normalized_split()).drop(SPLIT)


def slice_fixed_width(records: DataFrame, layout: list[tuple[int, int]]) -> DataFrame:
    """Add ``fields``: normalised 1-based ``(start, length)`` slices."""
    slices = slice_layout(F.col("value"), layout)
    return records.withColumn("fields", F.array(*[normalize_field(s) for s in slices]))
