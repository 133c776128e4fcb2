"""Flattening nested data: structs to columns, arrays to rows.

Each step is one ``select`` (structs) or one ``explode_outer`` per array, so
the whole flattening is a single narrow plan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(path: list[str]) -> Column:
    col = F.col(f"`{path[0]}`")
    for name in path[1:]:
        col = col.getField(name)
    return col


def struct_leaves(schema: T.StructType, sep: str = ".") -> list[tuple[str, Column]]:
    """Depth-first ``(name, column)`` of every top-level column, structs replaced by leaves."""
    out: list[tuple[str, Column]] = []

    def walk(path: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            if not dtype.fields:
                raise ValueError(f"empty struct at {sep.join(path)}")
            for f in dtype.fields:
                walk(path + [f.name], f.dataType)
        else:
            out.append((sep.join(path), _quoted(path)))

    for field in schema.fields:
        walk([field.name], field.dataType)
    return out


def _check_unique(names: list[str]) -> None:
    seen: set[str] = set()
    dupes = sorted({n for n in names if n.lower() in seen or seen.add(n.lower())})
    if dupes:
        raise ValueError(f"flattening gives duplicate column name(s): {', '.join(dupes)}")


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Replace every struct column by its leaves named ``a<sep>b<sep>c``; arrays stay.

    A NULL struct gives NULL leaves.  Name collisions and empty structs are
    errors.
    """
    leaves = struct_leaves(df.schema, sep)
    _check_unique([n for n, _ in leaves])
    return df.select(*[col.alias(name) for name, col in leaves])


def explode_arrays(df: DataFrame) -> DataFrame:
    """Explode every top-level array column; NULL or empty keeps one row with NULL.

    Sibling arrays multiply (a cross product of their elements per row).
    """
    out = df
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            out = out.withColumn(field.name, F.explode_outer(F.col(f"`{field.name}`")))
    return out


def _has_nested(schema: T.StructType) -> bool:
    return any(isinstance(f.dataType, (T.StructType, T.ArrayType)) for f in schema.fields)


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Alternate struct flattening and array exploding until every column is atomic.

    Maps are left as opaque values.
    """
    out = df
    while _has_nested(out.schema):
        out = explode_arrays(flatten_structs(out, sep))
    return out
