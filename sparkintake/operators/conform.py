"""Projections onto a target schema: conform, rename, derive, audit columns, protect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.protect import decrypt, encrypt, row_hash
from sparkintake.functions.types import convert
from sparkintake.sources.structured import unknown_columns


def conform_to_schema(df: DataFrame, target: T.StructType | str, formats: dict[str, str] | None = None) -> DataFrame:
    """Target columns in target order, converted; values that do not convert are NULL.

    Names match ignoring case, extra columns are dropped, and absent target
    columns are NULL.  Text is converted exactly (see
    :func:`sparkintake.functions.types.convert`); other types are cast.
    ``target`` is a ``StructType`` or a DDL string.
    """
    schema = T.StructType.fromDDL(target) if isinstance(target, str) else target
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        col = F.col(f"`{src}`")
        if isinstance(df.schema[src].dataType, T.StringType):
            pattern = (formats or {}).get(f.name)
            cols.append(convert(col, f.dataType, pattern).alias(f.name))
        else:
            cols.append(col.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def source_column_check(source: list[str], target: list[str]) -> tuple[bool, list[str]]:
    """``(ok, unknown)``: whether every source name matches a target name ignoring case."""
    unknown = unknown_columns(source, target)
    return not unknown, unknown


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to target names, matched ignoring case; keys the frame lacks are ignored."""
    names = {source.lower(): target for source, target in mapping.items()}
    return df.select(*[F.col(f"`{c}`").alias(names.get(c.lower(), c)) for c in df.columns])


def derive_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace columns by SQL expressions over the input row, keeping names and types.

    Every expression sees the original values, not another expression's
    result.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.expr(sql).cast(types[c]) if c in types else F.expr(sql) for c, sql in expressions.items()})


def add_audit_columns(df: DataFrame, values: dict[str, str | None], target: T.StructType) -> DataFrame:
    """Add constant audit columns the target has and the source lacks, in the target's types.

    A key the target lacks is an error; ``None`` or the text ``null`` gives
    NULL; a column the source already has keeps its delivered values.
    """
    target_types = {f.name.lower(): f for f in target.fields}
    present = {c.lower() for c in df.columns}
    unknown = sorted(k for k in values if k.lower() not in target_types)
    if unknown:
        raise ValueError(f"audit column(s) not in the target: {', '.join(unknown)}")
    added = {}
    for key, value in values.items():
        if key.lower() in present:
            continue
        f = target_types[key.lower()]
        text = None if value is None or str(value).lower() == "null" else str(value)
        lit = F.lit(text).cast("string")
        added[f.name] = convert(lit, f.dataType) if text is not None else F.lit(None).cast(f.dataType)
    return df.withColumns(added)


def add_row_hash(df: DataFrame, columns: list[str], name: str = "row_hash", secret: str | None = None) -> DataFrame:
    """Add a hex SHA-256 of ``columns``, equal exactly when their values are equal."""
    return df.withColumn(name, row_hash([(c, df.schema[c].dataType) for c in columns], secret))


def encrypt_columns(df: DataFrame, key: str | None, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by ciphertext text; nothing changes without a key or a column list."""
    if not key or not columns:
        return df
    return df.withColumns({c: encrypt(F.col(f"`{c}`"), key) for c in columns})


def decrypt_columns(df: DataFrame, key: str, columns: dict[str, T.DataType | str]) -> DataFrame:
    """Restore encrypted columns to their original types under the same key."""
    out = {}
    for c, dtype in columns.items():
        t = T.DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
        out[c] = decrypt(F.col(f"`{c}`"), key, t)
    return df.withColumns(out)
