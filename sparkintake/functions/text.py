"""Column expressions for raw text fields and records.

Everything here returns a ``Column`` so it stays inside Spark's generated
code; nothing runs in Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: what a JVM ``String.trim`` removes.
# Spark's own ``trim`` only removes spaces, so tabs and a trailing ``\r``
# from CRLF files would survive it.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def full_match(col: Column | str, pattern: str) -> Column:
    """True when ``pattern`` (a Java regex) matches the whole value."""
    return F.col(col).rlike(f"^(?:{pattern})$") if isinstance(col, str) else col.rlike(f"^(?:{pattern})$")


def plain_path(path: Column) -> Column:
    """A file's path without scheme and host, and with escapes such as ``%20`` undone.

    Paths without a scheme are returned as they are.
    """
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)"
    decoded = F.try_url_decode(F.replace(F.regexp_replace(path, scheme, ""), F.lit("+"), F.lit("%2B")))
    return F.when(path.rlike(scheme), decoded).otherwise(path)


def path_below(path: Column, folder: str) -> Column:
    """The part of a file's path that follows ``folder``, with its leading slash."""
    root = re.sub("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "", folder).rstrip("/")
    plain = plain_path(path)
    return F.when(plain.startswith(root + "/"), plain.substr(F.lit(len(root) + 1), F.length(plain))).otherwise(plain)


def trim_control(col: Column) -> Column:
    """Trim every character up to U+0020 from both ends."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def strip_enclosing_quotes(col: Column) -> Column:
    """Remove one enclosing pair of double quotes.

    Inner quotes and a quote on one side only are kept.  A lone ``"`` counts
    as its own opening and closing quote and becomes empty.
    """
    inner = col.substr(F.lit(2), F.greatest(F.length(col) - 2, F.lit(0)))
    return F.when(col.startswith('"') & col.endswith('"'), inner).otherwise(col)


def normalize_field(col: Column) -> Column:
    """Trim, strip one enclosing quote pair, trim again; empty becomes NULL."""
    cleaned = trim_control(strip_enclosing_quotes(trim_control(col)))
    return F.nullif(cleaned, F.lit(""))


def normalize_fields(arr: Column) -> Column:
    """Apply :func:`normalize_field` to every element of an array column."""
    return F.transform(arr, normalize_field)


def split_keep_empty(col: Column, delimiter_regex: str) -> Column:
    """Split on every regex match, keeping empty and trailing empty pieces."""
    return F.split(col, delimiter_regex, -1)


def cleanse(col: Column, cleanse_regex: str | None) -> Column:
    """Delete every match of ``cleanse_regex``; identity when it is empty."""
    if not cleanse_regex:
        return col
    return F.regexp_replace(col, cleanse_regex, "")


def first_match(col: Column, pattern: str) -> Column:
    """The first match of ``pattern`` in the value, or NULL when none."""
    return F.regexp_substr(col, F.lit(pattern))


def slice_layout(col: Column, layout: list[tuple[int, int]]) -> list[Column]:
    """1-based ``(start, length)`` slices, cut at the record end.

    A slice that starts beyond the end of the record is NULL.
    """
    out = []
    for start, length in layout:
        out.append(F.when(F.length(col) >= start, F.substring(col, start, length)))
    return out


def parse_layout(layout: str | None) -> list[tuple[int, int]]:
    """Parse ``"start|length,start|length"``; a layout without a pair fails."""
    if not layout or "|" not in layout:
        raise ValueError(
            "record layout must be 'start|length,start|length,...', got %r" % (layout,)
        )
    pairs = []
    for part in layout.split(","):
        start, length = part.strip().split("|")
        pairs.append((int(start), int(length)))
    return pairs
