"""Preparation of a feed: raw records to a flagged frame, nothing written.

``prepare_*`` functions follow a fixed order per file: keep files whose path
fully matches the pattern, drop zero-length records, strip header and footer
records, keep one record type, cleanse, split or slice, normalise, bind by
position, add path and header tags, then convert and flag every value once.

The result has ``source_file``, ``pos``, ``raw_fields`` (normalised text in
field order), the typed target columns, and ``failed_columns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.text import parse_layout
from sparkintake.operators.records import (
    SPLIT,
    apply_edges,
    cleanse_records,
    drop_empty,
    field_at,
    file_edges,
    match_files,
    normalized_split,
    select_record_type,
    slice_fixed_width,
    split_fields,
)
from sparkintake.operators.tags import header_values, tag_values
from sparkintake.operators.validate import FIELD_COUNT, RECORD_LENGTH, Check, TypedColumn, flag
from sparkintake.spec import ROLE_AUDIT, ROLE_HEADER, ROLE_TAG, FeedSpec

RAW = "raw_fields"
KEEP = ["source_file", "pos", RAW]


def raw_fields(flagged: DataFrame) -> Column:
    """The normalised text fields of each record, in field order.

    Delimited feeds keep the raw split and normalise it here, so the array
    work is done only for the rows a caller selects (typically rejects).
    """
    if SPLIT in flagged.columns:
        return normalized_split()
    return F.col(RAW)


def _raw_tags(path: Column, spec: FeedSpec) -> list[Column]:
    """Text of each tag group of the path; a path the pattern misses is an error."""
    return tag_values(path, spec.tag_pattern, [f"_tag_{i}" for i in range(1, len(spec.tag_columns) + 1)])


def strip_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Matching files, zero-length records removed, header and footer stripped.

    When the feed takes values from its header lines, every kept record also
    carries them as text columns named after the header columns.  Path tags
    are computed on the same one-row-per-file table when there is one, so
    the path regex runs once per file rather than once per record.
    """
    recs = drop_empty(match_files(records.select("file_path", "pos", "value"), spec.file_pattern))
    want_header = bool(spec.header_pattern and spec.header_columns)
    edges = file_edges(recs, spec.header_lines, spec.footer_lines, with_header_text=want_header)
    if edges is not None and want_header:
        edges = edges.select(
            *[c for c in edges.columns if c != "header_lines"],
            *header_values(F.col("header_lines"), spec.header_pattern, spec.header_columns),
        )
    if edges is not None and spec.tag_pattern and spec.tag_columns:
        edges = edges.select("*", *_raw_tags(F.col("file_path"), spec))
    return apply_edges(recs, edges)


def tag_columns(spec: FeedSpec, records: DataFrame) -> list[TypedColumn]:
    """Typed tag columns from the per-file tag text, or from each record's path."""
    if not (spec.tag_pattern and spec.tag_columns):
        return []
    tag_specs = {c.name: c for c in spec.by_role(ROLE_TAG)}
    per_file = "_tag_1" in records.columns
    raws = [F.col(f"_tag_{i}") for i in range(1, len(spec.tag_columns) + 1)] if per_file else _raw_tags(F.col("file_path"), spec)
    cols = []
    for name, raw in zip(spec.tag_columns, raws):
        c = tag_specs.get(name)
        cols.append(TypedColumn(name, raw, c.dtype if c else T.StringType(), c.format if c else None))
    return cols


def _header_columns(spec: FeedSpec) -> list[TypedColumn]:
    specs = {c.name: c for c in spec.by_role(ROLE_HEADER)}
    out = []
    for name in spec.header_columns if spec.header_pattern else ():
        c = specs.get(name)
        out.append(TypedColumn(name, F.col(f"`{name}`"), c.dtype if c else T.StringType(), c.format if c else None))
    return out


def _typed(spec: FeedSpec, raw_of) -> list[TypedColumn]:
    return [
        TypedColumn(c.flat_name, raw_of(i, c), c.dtype, c.format)
        for i, c in enumerate(spec.data_columns)
    ]


def _audit_columns(spec: FeedSpec, audit_values: dict | None) -> list[Column]:
    """Constant audit columns the target has; ``source_file`` is the path."""
    out = []
    values = dict(audit_values or {})
    for c in spec.by_role(ROLE_AUDIT):
        if c.name == "source_file":
            continue
        if c.name in values:
            v = values[c.name]
            lit = F.lit(None) if v is None or (isinstance(v, str) and v.lower() == "null") else F.lit(v)
            out.append(lit.cast(c.dtype).alias(c.name))
    return out


def prepare_delimited(records: DataFrame, spec: FeedSpec, audit_values: dict | None = None) -> DataFrame:
    """Flagged frame of a delimited feed (text, or decoded binary records).

    Fields bind to the data columns by position; missing fields are NULL.
    When validating, a record whose field count differs from the number of
    data columns fails ``field_count``.
    """
    recs = strip_records(records, spec)
    recs = select_record_type(recs, spec.record_format)
    recs = cleanse_records(recs, spec.cleanse_regex)
    recs = split_fields(recs, spec.field_delimiter or ",")
    n = len(spec.data_columns)
    recs = recs.withColumnRenamed("file_path", "source_file")
    recs = recs.withColumn("file_path", F.col("source_file"))
    columns = _typed(spec, lambda i, c: field_at(i))
    columns += tag_columns(spec, recs) + _header_columns(spec)
    checks = [Check(FIELD_COUNT, F.col("field_count") != n)]
    flagged = flag(recs, columns, checks, validating=spec.validating, keep=["source_file", "pos", SPLIT, "field_count"])
    return flagged.select("*", *_audit_columns(spec, audit_values))


def prepare_fixed_width(records: DataFrame, spec: FeedSpec, audit_values: dict | None = None) -> DataFrame:
    """Flagged frame of a fixed-width feed sliced by ``record_layout``.

    When validating, a record shorter than the layout fails ``record_length``.
    """
    layout = parse_layout(spec.record_layout)
    width = max(start + length - 1 for start, length in layout)
    recs = strip_records(records, spec)
    recs = select_record_type(recs, spec.record_format)
    recs = cleanse_records(recs, spec.cleanse_regex)
    recs = slice_fixed_width(recs, layout)
    recs = recs.withColumnRenamed("file_path", "source_file").withColumnRenamed("fields", RAW)
    recs = recs.withColumn("file_path", F.col("source_file")).withColumn("record_length", F.length("value"))
    columns = _typed(spec, lambda i, c: F.get(F.col("raw_fields"), i))
    columns += tag_columns(spec, recs) + _header_columns(spec)
    checks = [Check(RECORD_LENGTH, F.col("record_length") < width)]
    flagged = flag(recs, columns, checks, validating=spec.validating, keep=KEEP)
    return flagged.select("*", *_audit_columns(spec, audit_values))


def target_columns(spec: FeedSpec) -> list[str]:
    """Output column names: data, tag and header columns in spec order, then ``source_file``."""
    names = [c.flat_name for c in spec.data_columns]
    names += list(spec.tag_columns) if spec.tag_pattern else []
    names += list(spec.header_columns) if spec.header_pattern else []
    return names + ["source_file"]


def raw_columns(spec: FeedSpec) -> list[Column]:
    """The data columns' normalised text, by position (NULL where missing)."""
    if spec.reader_format == "fixedwidth":
        return [F.get(F.col(RAW), i).alias(c.flat_name) for i, c in enumerate(spec.data_columns)]
    return [field_at(i).alias(c.flat_name) for i, c in enumerate(spec.data_columns)]


def prepare_nested(flat: DataFrame, spec: FeedSpec, corrupt_col: str = "corrupt_record") -> DataFrame:
    """Flagged frame of flattened documents (text leaves) matched to the target ignoring case.

    A target column takes the flattened column of the same name, or of its
    source name; absent keys give NULL.  A document that did not parse fails
    ``corrupt_record``.
    """
    by_lower = {c.lower(): c for c in flat.columns}

    def source_of(c):
        for candidate in (c.flat_name, (c.source_name or "").replace(".", "_")):
            if candidate and candidate.lower() in by_lower:
                return F.col(f"`{by_lower[candidate.lower()]}`").cast("string")
        return F.lit(None).cast("string")

    recs = flat.withColumnRenamed("file_path", "source_file")
    raws = [source_of(c) for c in spec.data_columns]
    recs = recs.withColumn(RAW, F.array(*raws))
    columns = [TypedColumn(c.flat_name, F.get(F.col(RAW), i), c.dtype, c.format) for i, c in enumerate(spec.data_columns)]
    checks = [Check(corrupt_col, F.col(corrupt_col).isNotNull())] if corrupt_col in flat.columns else []
    keep = KEEP + ([corrupt_col] if corrupt_col in flat.columns else [])
    return flag(recs, columns, checks, validating=spec.validating, keep=keep)
