"""Loads of the landing zone's feeds into catalog tables.

Each load prepares its feed, gates every file, then writes accepted rows to
``<database>.<target_table>`` with the feed's write mode and partitioning,
and rejects to ``<table location>.rejected``.  It returns the rows it wrote,
read back from the target by their load id.

The caller supplies the database (and thereby where tables live), the
encryption key and the load id.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.operators.validate import ErrorThresholdExceeded, enforce_error_threshold, quality_counts
from sparkintake.plans.feeds import prepare_delimited, prepare_fixed_width, raw_columns, target_columns
from sparkintake.plans.ingest import CHANGES, LoadResult, Target, load
from sparkintake.plans.landing import LINES, FileLanding, Landing
from sparkintake.sinks.writers import save_table
from sparkintake.sources.blobs import compressed_lines, select_blobs, text_records
from sparkintake.spec import FeedSpec

LOAD_ID = "load_id"


def new_load_id() -> str:
    return "load-" + uuid.uuid4().hex[:16]


def flagged_frame(landing: Landing, spec: FeedSpec, without: DataFrame | None = None) -> DataFrame:
    """The flagged frame of a line-based, compressed or control-character feed, less the files ``without`` lists."""
    source = landing.source(spec, without)
    if spec.reader_format == "fixedwidth":
        return prepare_fixed_width(source, spec)
    if spec.source_table == "raw_blobs":
        blobs = select_blobs(source, spec.file_pattern)
        if spec.reader_format == "binary":
            records = text_records(blobs, spec.record_delimiter, spec.encoding)
        else:
            records = compressed_lines(blobs, spec.encoding or "UTF-8")
        return prepare_delimited(records, spec)
    return prepare_delimited(source, spec)


HISTORY_TABLE = "load_history"
HISTORY_SCHEMA = (
    "dataset string, target_table string, load_id string, status string, files bigint, "
    "rows_written bigint, rows_rejected bigint, started_at timestamp_ntz, finished_at timestamp_ntz"
)


def record_load(spark: SparkSession, database: str, row: tuple) -> None:
    """Append one run's summary to ``<database>.load_history`` (a few bytes of metadata)."""
    save_table(spark.createDataFrame([row], HISTORY_SCHEMA), f"{database}.{HISTORY_TABLE}")


def recorded_load(
    flagged: DataFrame, spec: FeedSpec, database: str, columns: list[str], raw: list[Column], load_id: str, table: str | None = None, target: Target | None = None, **options
) -> LoadResult:
    """Gate and write a flagged frame to ``<database>.<table>`` (default: the feed's target), or to ``target``.

    Every run, loaded or stopped by the gate, leaves one row in the database's
    load history; its ``files`` are all files the gate judged.  ``options``
    are those of :func:`~sparkintake.plans.ingest.load`.
    """
    spark, table, started = flagged.sparkSession, table or spec.target_table, datetime.now()
    try:
        result = load(flagged, spec, target or Target(table=f"{database}.{table}"), columns, raw, **options)
    except ErrorThresholdExceeded as exc:
        record_load(spark, database, (spec.dataset, table, load_id, "gate_failed", exc.files, 0, 0, started, datetime.now()))
        raise
    record_load(
        spark, database, (spec.dataset, table, load_id, "loaded", result.files, result.rows_written, result.rows_rejected, started, datetime.now())
    )
    return result


def load_feed(
    landing: Landing,
    spec: FeedSpec,
    database: str,
    key: str | None = None,
    load_id: str | None = None,
    without: DataFrame | None = None,
    mode: str | None = None,
    added: dict[str, Column] | None = None,
    renames: dict[str, str] | None = None,
    derived: dict[str, str] | None = None,
    target: Target | None = None,
) -> tuple[LoadResult, str]:
    """Prepare, gate and write one feed; returns the result and the table name.

    Files that ``without`` lists as ``file_path`` are left out.  ``added``
    gives further target columns: constants for audit, or expressions over the
    feed's columns.  ``renames`` maps column names to those of the target, and
    ``derived`` replaces columns by SQL expressions over the renamed row.  Loading
    again under the same ``load_id`` replaces that load's rows and rejects.
    """
    load_id = load_id or new_load_id()
    result = recorded_load(
        flagged_frame(landing, spec, without), spec, database, target_columns(spec), raw_columns(spec), load_id,
        key=key, audit={**(added or {}), LOAD_ID: F.lit(load_id)}, mode=mode, files=landing.files(spec, without), run=f"{LOAD_ID}={load_id}", renames=renames,
        derived=derived, target=target,
    )
    return result, f"{database}.{spec.target_table}"


def load_folder(landing: FileLanding, database: str, key: str | None = None) -> DataFrame:
    """Load every text file of a folder with the feed whose pattern claims it.

    All files are gated before anything is written.  Returns one row per file:
    ``file_path, dataset, status, accepted, rejected``.  A file that no feed claims
    is reported as ``unclaimed``, without a dataset.
    """
    feeds = [spec for spec in landing.feeds.values() if spec.source_table == LINES]
    report = landing.all_files().select("file_path", F.lit(None).cast("string").alias("dataset"), F.lit(0).cast("long").alias("valid"), F.lit(0).cast("long").alias("invalid"))
    for spec in feeds:
        counts = quality_counts(flagged_frame(landing, spec), files=landing.files(spec)).checkpoint()
        if spec.validating:
            enforce_error_threshold(counts, spec.error_threshold_pct)
        report = report.unionByName(counts.select("file_path", F.lit(spec.dataset).alias("dataset"), "valid", "invalid"))
    for spec in feeds:
        load_feed(landing, spec, database, key)
    files = report.groupBy("file_path").agg(F.max("dataset").alias("dataset"), F.sum("valid").alias("accepted"), F.sum("invalid").alias("rejected"))
    status = F.when(F.col("dataset").isNull(), "unclaimed").otherwise("loaded")
    return files.select("file_path", "dataset", status.alias("status"), "accepted", "rejected")


def written_rows(spark: SparkSession, table: str, load_id: str, columns: list[str]) -> DataFrame:
    return spark.table(table).where(F.col(LOAD_ID) == load_id).select(*columns)


def _run(spark, landing_dir, dataset, database, key, columns_extra=("row_hash",), mode=None):
    landing = Landing(spark, landing_dir)
    spec = landing.feed(dataset)
    load_id = new_load_id()
    _, table = load_feed(landing, spec, database, key, load_id, mode=mode)
    cols = target_columns(spec) + [c for c in columns_extra if c == spec.hash_column]
    return written_rows(spark, table, load_id, cols)


def ingest_txn_feed(spark: SparkSession, landing_dir: str, database: str, key: str) -> DataFrame:
    """Load every landed txn file; memo encrypted under ``key``, rows hashed, partitioned by feed date."""
    return _run(spark, landing_dir, "txn", database, key)


def ingest_compressed_txn(spark: SparkSession, landing_dir: str, database: str, key: str) -> DataFrame:
    """Load gzip and zip txn deliveries into the same typed target as the plain txn feed."""
    return _run(spark, landing_dir, "txn_compressed", database, key)


def ingest_ledger_feed(spark: SparkSession, landing_dir: str, database: str) -> DataFrame:
    """Load fixed-width ledger files, tagged with their batch header line; overwrites the target."""
    return _run(spark, landing_dir, "ledger", database, None)


def ingest_multi_layout_feed(spark: SparkSession, landing_dir: str, database: str) -> DataFrame:
    """Load one record type of the multi-layout CSV files, unvalidated (threshold 100)."""
    return _run(spark, landing_dir, "multi", database, None)


def ingest_policy_ctrl_feed(spark: SparkSession, landing_dir: str, database: str, key: str | None) -> DataFrame:
    """Load the Latin-1 control-character policy files; holder names encrypted when a key is given."""
    return _run(spark, landing_dir, "policies", database, key)


def ingest_policies_to_database(landing: Landing, database: str, url: str, table: str, rejects: str) -> DataFrame:
    """Load the policy feed into the database table ``table`` at ``url``; returns that table.

    Column names and types are those of the table.  ``rejects`` is the folder for
    rejected records, as ORC files; they never reach the database, and a load that fails
    its gate changes nothing there.  ``database`` keeps the load history.
    """
    spec = landing.feed("policies").with_options(hash_column=None, encrypt_columns=())
    load_feed(landing, spec, database, target=Target(url=url, database_table=table, reject_path=rejects, reject_fmt="orc"))
    return landing.spark.read.jdbc(url, table)


def ingest_run_folder(spark: SparkSession, landing_dir: str, database: str, run_id: str, table: str = "curated_txns_runs") -> DataFrame:
    """Load only the uncompressed txn files delivered under ``run_id``; a rerun replaces that run's rows.

    The target is partitioned by ``run_id``, so other runs are untouched.  A rerun
    without any accepted row leaves the run empty.
    """
    landing = Landing(spark, landing_dir)
    spec = landing.feed("txn").with_options(hash_column=None, encrypt_columns=(), partition_columns=())
    files = landing.table("landed_files").where(
        (F.col("dataset") == "txn") & (F.col("compression") == "none") & (F.col("run_id") == run_id)
    ).select("file_path")
    records = landing.source(spec).join(files, "file_path", "left_semi")
    flagged = prepare_delimited(records, spec).withColumn("run_id", F.lit(run_id))
    columns = target_columns(spec) + ["run_id"]
    target = f"{database}.{table}"
    recorded_load(flagged, spec, database, columns, raw_columns(spec), new_load_id(), table, mode="append", files=files.distinct(), run=f"run_id={run_id}")
    return spark.table(target).where(F.col("run_id") == run_id).select(*columns)


def load_passing_files(spark: SparkSession, landing_dir: str, database: str, dataset: str, threshold: float, key: str | None = None) -> DataFrame:
    """Load a feed at ``threshold``; if the gate fails, load again without the failing files.

    The failed attempt writes nothing.  Returns the target's rows.
    """
    landing = Landing(spark, landing_dir)
    spec = landing.feed(dataset).with_options(error_threshold_pct=threshold)
    try:
        _, table = load_feed(landing, spec, database, key)
    except ErrorThresholdExceeded as exc:
        _, table = load_feed(landing, spec, database, key, without=exc.frame)
    return spark.table(table).select(*target_columns(spec))


def append_txn_changes(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    load_id: str | None = None,
    renames: dict[str, str] | None = None,
    derived: dict[str, str] | None = None,
) -> DataFrame:
    """Append accepted txn rows whose business values ``table`` lacks; return the appended rows.

    Business values are the eight data columns, as they are after ``renames`` and
    ``derived``, compared NULL-safely with those of the target.  The rows are
    unencrypted and unhashed, and each distinct one is appended once, under
    ``load_id``.  A rerun appends nothing, nor does a load that fails its gate.
    """
    landing = Landing(spark, landing_dir)
    database, _, name = table.rpartition(".")
    spec = landing.feed("txn").with_options(hash_column=None, encrypt_columns=(), target_table=name)
    result, _ = load_feed(
        landing, spec, database, load_id=load_id, mode=CHANGES, added={"loaded_at": F.localtimestamp()}, renames=renames, derived=derived
    )
    return result.valid


def load_history(spark: SparkSession, database: str) -> DataFrame:
    """The load history of a database: one row per load run."""
    return spark.table(f"{database}.{HISTORY_TABLE}")
