"""Validation: convert, flag, split, count and gate.

A *flagged frame* holds, for every record, its typed target columns, its
raw normalised text (``raw_fields``) and ``failed_columns``: the names of
the checks it fails, in target order.  Each value is converted exactly once
(:func:`sparkintake.functions.types.convert`); it fails when its text is
present and its conversion is NULL.  Valid and rejected rows are then two
complementary filters of the same frame, so the split needs no shuffle and
keeps duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.types import convert, failed
from sparkintake.sinks.shared import keep as keep_table

FAILED = "failed_columns"
FIELD_COUNT = "field_count"
RECORD_LENGTH = "record_length"


@dataclass(frozen=True)
class Check:
    """A named row-level check that is not tied to one column's type."""

    name: str
    fails: Column


@dataclass(frozen=True)
class TypedColumn:
    """Target column ``name`` of ``dtype`` converted from the text ``raw``."""

    name: str
    raw: Column
    dtype: T.DataType
    pattern: str | None = None
    validate: bool = True


def flag(
    df: DataFrame,
    columns: list[TypedColumn],
    checks: list[Check] = (),
    validating: bool = True,
    keep: list[str] = (),
) -> DataFrame:
    """Convert every column and add ``failed_columns`` (empty when valid).

    With ``validating`` off nothing fails: values that do not convert are
    simply NULL.  ``keep`` names input columns carried through unchanged.
    """
    staged = df.select(
        *[F.col(f"`{k}`") for k in keep],
        *[c.raw.alias(f"__raw_{i}") for i, c in enumerate(columns)],
        *[chk.fails.alias(f"__chk_{i}") for i, chk in enumerate(checks)],
    )
    typed = [convert(F.col(f"__raw_{i}"), c.dtype, c.pattern).alias(c.name) for i, c in enumerate(columns)]
    converted = staged.select(
        *[F.col(f"`{k}`") for k in keep],
        *[F.col(f"__raw_{i}") for i in range(len(columns))],
        *[F.col(f"__chk_{i}") for i in range(len(checks))],
        *typed,
    )
    if validating:
        reasons = [F.when(F.col(f"__chk_{i}"), F.lit(chk.name)) for i, chk in enumerate(checks)]
        reasons += [
            F.when(failed(F.col(f"__raw_{i}"), F.col(f"`{c.name}`")), F.lit(c.name))
            for i, c in enumerate(columns)
            if c.validate
        ]
        fails = F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")
    else:
        fails = F.array().cast("array<string>")
    out_cols = [k for k in keep] + [c.name for c in columns]
    # The typed values and their failures leave through a one-row generator.
    # A filter on them (valid or rejected rows) then stays above it instead of
    # being pushed down and re-deriving every conversion at each use.
    row = F.struct(*[F.col(f"`{c}`") for c in out_cols], fails.alias(FAILED))
    return converted.select(F.inline(F.array(row)))


def is_valid() -> Column:
    return F.size(F.col(FAILED)) == 0


def split_rejects(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: complementary filters, duplicates kept."""
    return flagged.where(is_valid()), flagged.where(~is_valid())


def quality_counts(flagged: DataFrame, file_col: str = "source_file", files: DataFrame | None = None) -> DataFrame:
    """Per file: ``total``, ``valid``, ``invalid`` and floored ``error_pct``.

    One aggregation with map-side partial counts, so a very large file costs
    no more shuffle than a small one.  ``files`` (distinct ``file_path``) adds
    the files without a single record, with zero counts.
    """
    counts = flagged.groupBy(F.col(file_col).alias("file_path")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_valid()).alias("valid"),
    )
    if files is not None:
        # Written first: the planner would otherwise carry the join's condition through the whole feed.
        counts = files.select("file_path").join(keep_table(counts, "file-counts"), "file_path", "left").fillna(0, ["total", "valid"])
    counts = counts.withColumn("invalid", F.col("total") - F.col("valid"))
    return counts.select(
        "file_path",
        "total",
        "valid",
        "invalid",
        error_pct(F.col("invalid"), F.col("total")).alias("error_pct"),
    )


def error_pct(invalid: Column, total: Column) -> Column:
    """``floor(100 * invalid / total)`` as an int, 0 when total is 0."""
    return F.when(total > 0, F.floor(invalid * 100 / total)).otherwise(F.lit(0)).cast("int")


def threshold_breaches(counts: DataFrame, threshold: float) -> DataFrame:
    """Files whose floored error percentage exceeds ``threshold``.

    A threshold of 100 or more switches the gate off.
    """
    out = counts.select(
        "file_path",
        "error_pct",
        F.lit(float(threshold)).alias("threshold"),
    )
    if threshold >= 100:
        return out.where(F.lit(False))
    return out.where(F.col("error_pct") > F.lit(float(threshold)))


class ErrorThresholdExceeded(RuntimeError):
    """Raised before any write when files fail their error threshold.

    ``count`` is the number of breaching files among ``files``, ``sample`` up
    to 20 of them (worst first) and ``frame`` all of them, as a table in the
    shared folder that the message names, so callers can exclude them without
    bringing the list to the driver.
    """

    def __init__(self, count: int, sample: list[tuple[str, int]], threshold: float, frame: DataFrame, files: int):
        self.count = count
        self.sample = sample
        self.threshold = threshold
        self.frame = frame
        self.files = files
        shown = ", ".join(f"{p} ({e}%)" for p, e in sample)
        more = "" if count <= len(sample) else f" and {count - len(sample)} more, all listed in {frame.inputFiles()[0].rpartition('/')[0]}"
        super().__init__(f"error threshold {threshold}% exceeded by {count} file(s): {shown}{more}")


def enforce_error_threshold(counts: DataFrame, threshold: float) -> DataFrame:
    """Raise :class:`ErrorThresholdExceeded` when any file breaches; else return the (empty) breaches.

    Only a count and a sample of at most 20 breaching files reach the driver.
    """
    breaches = threshold_breaches(counts, threshold)
    sample = breaches.orderBy(F.desc("error_pct"), "file_path").limit(20).collect()
    if sample:
        breaches = keep_table(breaches, "threshold-breaches")
        raise ErrorThresholdExceeded(breaches.count(), [(r["file_path"], r["error_pct"]) for r in sample], threshold, breaches, counts.count())
    return breaches
