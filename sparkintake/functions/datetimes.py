"""Date and timestamp parsing with per-column patterns.

Patterns use Spark's datetime letters.  Three behaviours of the legacy
parser that feeds rely on are kept:

* separator-delimited ``dd``, ``MM`` and ``HH`` also accept one digit, so
  ``1/12/2015`` parses with ``dd/MM/yyyy``;
* a pattern containing ``S`` takes a fraction of any length (1 to 9 digits)
  after its separator, truncated to microseconds;
* the text is trimmed before parsing.

Timestamps without an offset in the text are wall-clock values and come out
as ``timestamp_ntz``; text with an offset is an instant and comes out as its
UTC wall-clock time, also ``timestamp_ntz``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.text import trim_control

DEFAULT_PATTERN = "DEFAULT"

_ZONE_LETTERS = set("XxZzOV")


def relax_pattern(pattern: str) -> str:
    """Let separator-delimited two-letter day, month and hour fields take one digit."""
    out = []
    i = 0
    in_quote = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "'":
            in_quote = not in_quote
            out.append(ch)
            i += 1
            continue
        if not in_quote and pattern.startswith(("dd", "MM", "HH"), i):
            before = pattern[i - 1] if i > 0 else ""
            after = pattern[i + 2] if i + 2 < len(pattern) else ""
            run_longer = after == ch
            if not run_longer and not before.isalpha() and not after.isalpha():
                out.append(ch)
                i += 2
                continue
        out.append(ch)
        i += 1
    return "".join(out)


def _has_zone(pattern: str) -> bool:
    stripped = re.sub(r"'[^']*'", "", pattern)
    return any(c in _ZONE_LETTERS for c in stripped)


def _split_fraction(pattern: str) -> tuple[str, str | None]:
    """Split ``...ss.SSS`` into the whole-second pattern and the separator."""
    stripped = re.sub(r"'[^']*'", "", pattern)
    if "S" not in stripped:
        return pattern, None
    idx = pattern.index("S")
    base = pattern[:idx]
    sep = None
    if base and not base[-1].isalpha():
        sep = base[-1]
        base = base[:-1]
    rest = pattern[idx:].lstrip("S")
    if rest:
        raise ValueError("fraction must end the pattern: %r" % pattern)
    return base, sep


def parse_timestamp(text: Column, pattern: str | None) -> Column:
    """Parse trimmed text to ``timestamp_ntz``; NULL when it does not parse."""
    value = trim_control(text)
    if pattern is None or pattern.upper() == DEFAULT_PATTERN:
        return value.try_cast(T.TimestampNTZType())
    base, sep = _split_fraction(pattern)
    base = relax_pattern(base)
    if sep is not None:
        # Optional fraction; Spark reads 9 digits at most, keeps microseconds
        # and drops the rest, which truncates rather than rounds.
        value = F.regexp_replace(value, "(" + re.escape(sep) + "[0-9]{9})[0-9]+$", "$1")
        base = base + "[" + sep + "SSSSSSSSS]"
    if not _has_zone(base):
        value, base = F.concat(value, F.lit(" +00:00")), base + " XXX"
    # Counted from the epoch, so the session's zone and its clock changes play no part.
    instant = F.unix_micros(F.try_to_timestamp(value, F.lit(base)))
    return F.timestamp_add("MICROSECOND", instant, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))


def parse_date(text: Column, pattern: str | None) -> Column:
    """Parse trimmed text to a date; a time part in the pattern is dropped."""
    if pattern is None or pattern.upper() == DEFAULT_PATTERN:
        return trim_control(text).try_cast(T.DateType())
    return parse_timestamp(text, pattern).cast(T.DateType())


def parse_temporal(text: Column, dtype: T.DataType, pattern: str | None) -> Column:
    """Parse text to ``dtype`` (date, timestamp or timestamp_ntz)."""
    if isinstance(dtype, T.DateType):
        return parse_date(text, pattern)
    ts = parse_timestamp(text, pattern)
    if isinstance(dtype, T.TimestampType):
        return ts.cast(T.TimestampType())
    return ts


def format_for_string_target(text: Column, pattern: str) -> Column:
    """A date-patterned column whose target is text gets ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(parse_timestamp(text, pattern), "yyyy-MM-dd HH:mm:ss")
