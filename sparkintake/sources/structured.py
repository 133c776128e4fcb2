"""Self-describing sources: JSON, XML, CSV, Parquet, ORC, Avro, any format, catalog tables.

Schema inference for JSON and XML runs as a Spark aggregate
(``schema_of_variant_agg``) over the whole input, so it is distributed,
partial-aggregated and sees every record; the inferred schema is then used
by ``from_json`` / ``from_xml``.  Key matching ignores case: keys that differ
only in case (``isActive`` and ``IsActive``) merge into one lower-case field.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.sources.blobs import decode_text

CORRUPT = "corrupt_record"

_QUOTED = re.compile(r"(`(?:[^`]|``)*`)")


def variant_schema_to_ddl(schema: str) -> str:
    """Rewrite a variant schema string (``OBJECT<a: BIGINT>``) as Spark DDL.

    Objects become structs, decimals doubles, and unknown (``VOID``) values
    strings.  Quoted field names are left untouched.
    """
    parts = _QUOTED.split(schema)
    out = []
    for i, part in enumerate(parts):
        if i % 2 == 1:
            out.append(part)
            continue
        part = part.replace("OBJECT<", "STRUCT<")
        part = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", part)
        part = re.sub(r"\bVOID\b", "STRING", part)
        out.append(part)
    return "".join(out)


def _as_struct(ddl: str) -> T.StructType:
    dtype = T.DataType.fromDDL(ddl) if ddl.startswith("STRUCT<") else T.StructType([])
    return dtype if isinstance(dtype, T.StructType) else T.StructType([])


def text_leaves(dtype: T.DataType) -> T.DataType:
    """The same shape with every scalar as text, so values keep their exact text."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, text_leaves(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(text_leaves(dtype.elementType))
    return T.StringType()


def declared_fields(schema: T.StructType, names: list[str]) -> T.StructType:
    """The part of a schema that the dotted ``names`` cover, ignoring case; arrays are passed through."""
    wanted: dict[str, list[str]] = {}
    for name in names:
        head, _, rest = name.lower().partition(".")
        wanted.setdefault(head, []).append(rest)
    fields = []
    for f in schema.fields:
        inside = wanted.get(f.name.lower())
        if inside is None:
            continue
        in_array = isinstance(f.dataType, T.ArrayType)
        dtype = f.dataType.elementType if in_array else f.dataType
        if isinstance(dtype, T.StructType) and all(inside):
            dtype = declared_fields(dtype, inside)
            if not dtype.fields:
                continue
        fields.append(T.StructField(f.name, T.ArrayType(dtype) if in_array else dtype))
    return T.StructType(fields)


# --- case-insensitive merging -------------------------------------------------------


def merge_types(types: list[T.DataType]) -> T.DataType:
    """One type for values seen under several key spellings, names lower-cased."""
    if all(isinstance(t, T.StructType) for t in types):
        groups: dict[str, list[T.DataType]] = {}
        for t in types:
            for f in t.fields:
                groups.setdefault(f.name.lower(), []).append(f.dataType)
        return T.StructType([T.StructField(n, merge_types(ts)) for n, ts in groups.items()])
    if all(isinstance(t, T.ArrayType) for t in types):
        return T.ArrayType(merge_types([t.elementType for t in types]))
    first = types[0]
    if all(t == first for t in types):
        return first
    return T.StringType()


def positional_type(dtype: T.DataType) -> T.DataType:
    """The same type with struct fields renamed ``_0, _1, ...`` at every level.

    Casting to it is positional, which makes fields whose names differ only
    in case addressable without ambiguity.
    """
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f"_{i}", positional_type(f.dataType)) for i, f in enumerate(dtype.fields)])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(positional_type(dtype.elementType))
    return dtype


def conform(value: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Rebuild ``value`` (of ``positional_type(src)``) as ``dst`` (lower-cased, merged names)."""
    if isinstance(dst, T.StructType) and isinstance(src, T.StructType):
        fields = []
        for f in dst.fields:
            variants = [(i, s) for i, s in enumerate(src.fields) if s.name.lower() == f.name]
            parts = [conform(value.getField(f"_{i}"), s.dataType, f.dataType) for i, s in variants]
            if not parts:
                expr = F.lit(None).cast(f.dataType)
            elif len(parts) == 1:
                expr = parts[0]
            else:
                expr = F.coalesce(*parts)
            fields.append(expr.alias(f.name))
        return F.when(value.isNull(), F.lit(None).cast(dst)).otherwise(F.struct(*fields))
    if isinstance(dst, T.ArrayType) and isinstance(src, T.ArrayType):
        return F.transform(value, lambda e: conform(e, src.elementType, dst.elementType))
    if src == dst:
        return value
    if isinstance(dst, T.StructType) or isinstance(dst, T.ArrayType):
        return F.lit(None).cast(dst)
    return value.try_cast(dst) if not isinstance(dst, T.StringType) else value.cast(dst)


def lower_case_columns(df: DataFrame, struct_col: str, keep: list[str]) -> DataFrame:
    """Expand ``struct_col`` into lower-cased, case-merged top-level columns."""
    src = df.schema[struct_col].dataType
    dst = merge_types([src])
    merged = conform(F.col(struct_col).cast(positional_type(src)), src, dst)
    return df.select(*keep, merged.alias("_m")).select(*keep, "_m.*")


# --- JSON -------------------------------------------------------------------------


@contextmanager
def _exact_names(spark: SparkSession):
    """Keep fields apart whose names differ only in case, so that inference reports every spelling."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def _may_be_object(value: Column) -> Column:
    return value.rlike(r"^\s*\{")


def infer_json_schema(values: DataFrame, col: str = "value") -> T.StructType:
    """Union schema of all JSON objects in ``col`` (other and malformed values ignored)."""
    objects = values.where(_may_be_object(F.col(col)))
    with _exact_names(values.sparkSession):
        agg = objects.select(F.expr(f"schema_of_variant_agg(try_parse_json(`{col}`))")).first()[0]
    return _as_struct(variant_schema_to_ddl(agg or "VOID"))


def parse_json_records(
    records: DataFrame,
    schema: T.StructType | None = None,
    as_text: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Parse ``(file_path, pos, value)`` JSON records into lower-cased columns.

    ``as_text`` keeps every scalar as its JSON text, for exact validation
    later.  In permissive mode a value that is not an object, or a malformed
    one, gives NULL fields and its text in ``corrupt_record``;
    ``DROPMALFORMED`` drops it; ``FAILFAST`` raises.
    """
    inferred = schema or infer_json_schema(records)
    parse = text_leaves(inferred) if as_text else inferred
    parse_with_corrupt = T.StructType(parse.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    parsed = records.select(
        "file_path", "pos", "value",
        F.from_json(F.when(_may_be_object(F.col("value")), F.col("value")), parse_with_corrupt, options).alias("_j"),
    )
    corrupt = F.coalesce(F.col("_j").getField(CORRUPT), F.when(~_may_be_object(F.col("value")), F.col("value")))
    if mode.upper() == "FAILFAST":
        parsed = parsed.withColumn(
            "_j",
            F.when(corrupt.isNull(), F.col("_j")).otherwise(
                F.raise_error(F.concat(F.lit("malformed JSON record: "), corrupt)).cast(parse_with_corrupt)
            ),
        )
    if mode.upper() == "DROPMALFORMED":
        parsed = parsed.where(corrupt.isNull())
    out = parsed.select("file_path", "pos", F.col("_j").dropFields(CORRUPT).alias("_j"), corrupt.alias(CORRUPT))
    merged = lower_case_columns(out, "_j", ["file_path", "pos", CORRUPT])
    cols = [c for c in merged.columns if c not in ("file_path", "pos", CORRUPT)]
    return merged.select("file_path", "pos", *[F.col(f"`{c}`") for c in cols], CORRUPT)


def read_json_arrays(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """One row per element of the JSON array that each file under ``folder`` holds.

    Returns ``file_path``, ``element`` (from 1, in array order) and the fields of
    ``schema``, whose names match keys ignoring case at every level; absent keys
    give NULL.  Line breaks between tokens do not matter.  Empty arrays, and files
    that hold another JSON value, give no row; malformed JSON is an error.  Each
    file is read as one value.
    """
    documents = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    elements = documents.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.posexplode(F.try_variant_get(F.parse_json("value"), "$", "array<variant>")).alias("_at", "_element"),
    )
    parsed = parse_json_records(elements.select("file_path", (F.col("_at") + 1).cast("long").alias("pos"), F.to_json("_element").alias("value")))
    found = {f.name: f.dataType for f in parsed.schema.fields}
    fields = []
    for f in schema.fields:
        src = found.get(f.name.lower())
        value = F.lit(None).cast(f.dataType) if src is None else conform(F.col(f"`{f.name.lower()}`").cast(positional_type(src)), src, f.dataType)
        fields.append(value.alias(f.name))
    return parsed.select("file_path", F.col("pos").alias("element"), *fields)


def with_target_types(df: DataFrame, targets: list[tuple[str, T.DataType]], keep: list[str]) -> DataFrame:
    """Every target column with the target's type (NULL when absent or not convertible).

    Names match ignoring case; other columns are kept as they are.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target_names = {n.lower() for n, _ in targets}
    typed = []
    for name, dtype in targets:
        src = by_lower.get(name.lower())
        col = F.lit(None).cast(dtype) if src is None else F.col(f"`{src}`").try_cast(dtype)
        typed.append(col.alias(name))
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in target_names and c not in keep]
    return df.select(*[F.col(k) for k in keep], *typed, *rest)


# --- XML --------------------------------------------------------------------------


def xml_elements(blobs: DataFrame, row_tag: str, encoding: str = "UTF-8") -> DataFrame:
    """Every ``<row_tag>`` element of each file as ``(file_path, pos, value)``.

    Files need no root element; ``pos`` counts elements from 1 per file.
    """
    text = decode_text(F.col("content"), encoding)
    tag = re.escape(row_tag)
    pattern = rf"(?s)<{tag}(?:\s[^>]*)?/>|<{tag}(?:\s[^>]*)?>.*?</{tag}>"
    items = blobs.select(F.col("path").alias("file_path"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("_items"))
    return items.select("file_path", F.posexplode("_items").alias("pos", "value")).select(
        "file_path", (F.col("pos") + 1).cast("bigint").alias("pos"), "value"
    )


def infer_xml_schema(elements: DataFrame) -> T.StructType:
    """Schema of XML elements: a field repeated in any element is an array of its element type."""
    with _exact_names(elements.sparkSession):
        return _xml_schema(elements)


def _xml_schema(elements: DataFrame) -> T.StructType:
    variants = elements.select(F.expr("from_xml(value, 'variant')").alias("v"))
    top = _as_struct(variant_schema_to_ddl(variants.select(F.expr("schema_of_variant_agg(v)")).first()[0] or "VOID"))
    mixed = [f.name for f in top.fields if isinstance(f.dataType, T.VariantType)]
    if not mixed:
        return top
    aggs = []
    for name in mixed:
        path = "$." + name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else f"$['{name}']"
        element = F.expr(f"variant_get(v, '{path}', 'variant')")
        as_array = F.when(
            F.expr(f"schema_of_variant(variant_get(v, '{path}', 'variant'))").startswith("ARRAY"), element
        ).otherwise(F.expr(f"parse_json(concat('[', to_json(variant_get(v, '{path}', 'variant')), ']'))"))
        aggs.append(as_array.alias(name))
    arrays = variants.select(*aggs)
    resolved = arrays.select(*[F.expr(f"schema_of_variant_agg(`{n}`)").alias(n) for n in mixed]).first()
    fields = []
    for f in top.fields:
        if f.name in mixed:
            fields.append(T.StructField(f.name, T.DataType.fromDDL(variant_schema_to_ddl(resolved[f.name]))))
        else:
            fields.append(f)
    return T.StructType(fields)


def parse_xml_elements(elements: DataFrame, schema: T.StructType | None = None, as_text: bool = False) -> DataFrame:
    """Parse XML elements into lower-cased columns with a ``corrupt_record`` column."""
    inferred = schema or infer_xml_schema(elements)
    parse = text_leaves(inferred) if as_text else inferred
    parse_with_corrupt = T.StructType(parse.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = elements.select(
        "file_path",
        "pos",
        F.from_xml(F.col("value"), parse_with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}).alias("_j"),
    )
    out = parsed.select("file_path", "pos", F.col("_j").dropFields(CORRUPT).alias("_j"), F.col("_j").getField(CORRUPT).alias(CORRUPT))
    merged = lower_case_columns(out, "_j", ["file_path", "pos", CORRUPT])
    cols = [c for c in merged.columns if c not in ("file_path", "pos", CORRUPT)]
    return merged.select("file_path", "pos", *[F.col(f"`{c}`") for c in cols], CORRUPT)


# --- column subset check and file formats -------------------------------------------


class UnknownSourceColumns(ValueError):
    """A source has columns its target lacks."""


def unknown_columns(source_columns: list[str], target_columns: list[str]) -> list[str]:
    """Source names (lower-cased, sorted) that no target name matches ignoring case."""
    target = {c.lower() for c in target_columns}
    return sorted({c.lower() for c in source_columns if c.lower() not in target})


def check_source_columns(source_columns: list[str], target_columns: list[str], what: str = "source") -> None:
    """Raise :class:`UnknownSourceColumns` naming every source column the target lacks."""
    unknown = unknown_columns(source_columns, target_columns)
    if unknown:
        raise UnknownSourceColumns(f"{what} has column(s) the target lacks: {', '.join(unknown)}")


def read_checked(
    spark: SparkSession,
    fmt: str,
    path: str | list[str],
    target: T.StructType,
    options: dict | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read files of any Spark format as one dataset, refusing columns the target lacks.

    The check is on names only (ignoring case, order and type) and happens
    before any data is read.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    check_source_columns(df.columns, target.fieldNames(), f"{fmt} source")
    return df


def read_csv_positional(spark: SparkSession, path: str | list[str], columns: list[str], options: dict | None = None) -> DataFrame:
    """CSV bound by position to an all-string staging schema; short rows give NULLs, extra fields are ignored."""
    staging = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    opts = {"header": "false", "mode": "PERMISSIVE"}
    opts.update(options or {})
    return spark.read.schema(staging).options(**opts).csv(path)


def read_csv_header(spark: SparkSession, path: str | list[str], columns: list[str], options: dict | None = None) -> DataFrame:
    """CSV whose column names come from each file's header, output in ``columns`` order.

    Names match ignoring case, so file order may differ from the target's.
    """
    opts = {"header": "true", "inferSchema": "false"}
    opts.update(options or {})
    df = spark.read.options(**opts).csv(path)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[(F.col(f"`{by_lower[c.lower()]}`") if c.lower() in by_lower else F.lit(None).cast("string")).alias(c) for c in columns]
    )


def read_table(spark: SparkSession, database: str | None, table: str, view: str | None = None) -> DataFrame:
    """Read a catalog table and register it as a temporary view (named after the table by default)."""
    name = f"{database}.{table}" if database else table
    df = spark.table(name)
    df.createOrReplaceTempView(view or table)
    return df
