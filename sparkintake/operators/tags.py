"""Values taken from a file's path or its header lines and stamped on its rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.text import plain_path


def _group_count(pattern: str) -> int | None:
    try:
        return re.compile(pattern).groups
    except re.error:
        return None


def tag_values(path: Column, pattern: str, names: list[str] | tuple[str, ...]) -> list[Column]:
    """Group i of the first match of ``pattern`` in ``path`` as column ``names[i]``.

    Spare groups are ignored.  Fewer groups than names is an error, and so is
    a path the pattern does not match (raised when the row is evaluated).
    """
    groups = _group_count(pattern)
    if groups is not None and groups < len(names):
        raise ValueError(f"pattern {pattern!r} has {groups} group(s) for {len(names)} column(s)")
    path = plain_path(path)
    matched = path.rlike(pattern)
    out = []
    for i, name in enumerate(names, start=1):
        value = F.regexp_extract(path, pattern, i)
        out.append(
            F.when(matched, value)
            .otherwise(F.raise_error(F.concat(F.lit(f"tag pattern {pattern} does not match "), path)))
            .alias(name)
        )
    return out


def tag_from_filename(df: DataFrame, pattern: str, names: list[str], path_col: str = "file_path") -> DataFrame:
    """Add the captured groups of ``pattern`` in each row's file path as text columns."""
    return df.select("*", *tag_values(F.col(path_col), pattern, names))


def header_values(header_lines: Column, pattern: str, names: list[str] | tuple[str, ...]) -> list[Column]:
    """Groups of ``pattern`` matched against the header lines joined by ``\\n``."""
    joined = F.array_join(header_lines, "\n")
    return tag_values(joined, pattern, names)
