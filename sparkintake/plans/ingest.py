"""Loading a prepared feed: stage, gate, publish.

:func:`load` takes a flagged frame (see :mod:`sparkintake.plans.feeds`) and

1. writes it once to the shared folder, as finished target rows (renamed, derived,
   hashed, encrypted) or, for rejected records, as their raw text;
2. counts the staged records of each file and raises
   :class:`~sparkintake.operators.validate.ErrorThresholdExceeded` if any file breaches
   the threshold, before the target is touched;
3. publishes the rejects to ``<target>.rejected`` and the rows to the target: a
   catalog table, a database table or a path.

A lost executor costs only the tasks that it was running, and the source is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.protect import encrypt, row_hash
from sparkintake.operators.conform import derive_columns, rename_columns
from sparkintake.operators.validate import FAILED, enforce_error_threshold, is_valid, quality_counts
from sparkintake.sinks.shared import keep
from sparkintake.sinks.writers import append_table, new_changes, save_run, save_table, table_location, write_files, write_jdbc, write_rejects
from sparkintake.spec import FeedSpec


# Position of the record in its source file, kept on written rows so that a
# row can be traced back to (source_file, record_pos).
RECORD_POS = "record_pos"

# Write mode that appends only rows whose business values the target lacks.
CHANGES = "changes"


@dataclass
class Target:
    """Where a load writes: a catalog ``table``, a ``database_table`` at a JDBC ``url``, or files under ``uri``/``key``."""

    table: str | None = None
    uri: str | None = None
    key: str | None = None
    fmt: str = "parquet"
    table_path: str | None = None
    url: str | None = None
    database_table: str | None = None
    reject_path: str | None = None
    reject_fmt: str = "parquet"

    def rejects_location(self, spark) -> str:
        if self.reject_path:
            return self.reject_path
        if self.table:
            return table_location(spark, self.table).rstrip("/") + ".rejected"
        if self.uri:
            return self.uri.rstrip("/") + "/" + self.key + ".rejected"
        raise ValueError("a database target needs a path for its rejects")


@dataclass
class LoadResult:
    valid: DataFrame
    rejected: DataFrame
    counts: DataFrame
    rows_written: int
    rows_rejected: int
    files: int = 0


def protected_columns(df: DataFrame, spec: FeedSpec, columns: list[str], key: str | None = None, renames: dict[str, str] | None = None) -> list[Column]:
    """The target columns of ``df``: ``columns``, some of them encrypted, the row hash if the feed has one, and the position.

    The hash covers the data columns on plain values, mixing in the key when columns
    are encrypted, and is therefore equal exactly when those values are equal.
    Encryption happens only when both a key and a column list are given.  ``renames``
    tells the names that columns of the feed have in ``df``.
    """
    name = lambda c: (renames or {}).get(c, c)
    hidden = {name(c) for c in spec.encrypt_columns} if key else set()
    out = [encrypt(F.col(f"`{c}`"), key).alias(c) if c in hidden else F.col(f"`{c}`") for c in map(name, columns)]
    if spec.hash_column:
        data = [name(c.flat_name) for c in spec.data_columns]
        out.append(row_hash([(c, df.schema[c].dataType) for c in data], key if hidden else None).alias(spec.hash_column))
    return out + ([F.col("pos").alias(RECORD_POS)] if "pos" in df.columns else [])


def protect(valid: DataFrame, spec: FeedSpec, columns: list[str], key: str | None = None) -> DataFrame:
    """``valid`` as target rows (see :func:`protected_columns`)."""
    return valid.select(*protected_columns(valid, spec, columns, key))


def _raw_text(raw_columns: list[Column], df: DataFrame, key: str | None, spec: FeedSpec) -> list[Column]:
    """Raw text of a rejected record's data columns; the same columns as on the valid side are encrypted."""
    names = df.select(*raw_columns).columns
    hidden = spec.encrypt_columns if key else ()
    return [encrypt(c, key).alias(n) if n in hidden else c for c, n in zip(raw_columns, names)]


def reject_frame(rejected: DataFrame, raw_columns: list[Column], key: str | None, spec: FeedSpec) -> DataFrame:
    """Raw text of the data columns, failing names, file and position."""
    return rejected.select(*_raw_text(raw_columns, rejected, key, spec), F.col(FAILED), F.col("source_file"), F.col("pos"))


def load(
    flagged: DataFrame,
    spec: FeedSpec,
    target: Target,
    columns: list[str],
    raw_columns: list[Column],
    key: str | None = None,
    audit: dict[str, Column] | None = None,
    mode: str | None = None,
    files: DataFrame | None = None,
    run: str | None = None,
    renames: dict[str, str] | None = None,
    derived: dict[str, str] | None = None,
) -> LoadResult:
    """Stage the feed, gate every file, then publish rejects and valid rows.  Nothing is published when the gate fails.

    ``files`` lists the feed's files, so that those without records count too.
    ``run`` (``name=value``) identifies the load: its rows and rejects form partitions of
    that name, and loading the same run again replaces them.

    ``renames`` gives feed columns the names they have in the target.  ``derived`` then
    replaces columns by SQL expressions over the renamed row, and ``audit`` adds columns,
    from constants or from others.  In ``changes`` mode only rows are appended whose data
    columns, as they are then, no row of the target has; repeats are appended once.
    """
    spark = flagged.sparkSession
    named = derive_columns(rename_columns(flagged, renames or {}), derived or {})
    row = protected_columns(named, spec, columns, key, renames) + [c.alias(n) for n, c in (audit or {}).items()]
    staged = keep(named.select(
        "source_file", "pos", FAILED,
        F.when(is_valid(), F.struct(*row)).alias("row"), F.when(~is_valid(), F.struct(*_raw_text(raw_columns, named, key, spec))).alias("raw"),
    ), "staged-load")

    counts = quality_counts(staged, files=files)
    if spec.validating:
        enforce_error_threshold(counts, spec.error_threshold_pct)
    totals = counts.agg(F.sum("valid"), F.sum("invalid"), F.count("*")).first()
    n_valid, n_rejected, n_files = (int(n or 0) for n in totals)
    valid = staged.where(is_valid()).select("row.*")
    rejected = staged.where(~is_valid()).select("raw.*", FAILED, "source_file", "pos")

    if n_rejected or run:
        write_rejects(rejected, target.rejects_location(spark), target.reject_fmt, run)
    mode = mode or spec.write_mode
    if mode == CHANGES:
        business = [(renames or {}).get(c.flat_name, c.flat_name) for c in spec.data_columns]
        valid = keep(new_changes(valid, spark.table(target.table), business), "changes")
        n_valid = valid.count()
        append_table(valid, target.table)
    elif target.database_table:
        write_jdbc(valid, target.url, target.database_table)
    elif target.table and run and mode == "append":
        save_run(valid, target.table, *run.split("=", 1), spec.partition_columns, target.fmt, target.table_path)
    elif target.table:
        save_table(valid, target.table, mode, spec.partition_columns, target.fmt, target.table_path)
    else:
        write_files(valid, target.uri, target.key, target.fmt, mode, partition_by=spec.partition_columns)
    return LoadResult(valid, rejected, counts, n_valid, n_rejected, n_files)
