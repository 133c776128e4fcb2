"""Incremental loads as a Structured Streaming file source.

Each trigger picks up files not seen before (the stream's checkpoint is the
file log), and ``foreachBatch`` runs the batch pipeline on them: strip,
cleanse, split, normalise, type, flag, gate per file, hash, encrypt, write.
A file is always processed whole within one micro-batch.

Writes are idempotent by batch id: every batch writes into its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a failure
(also one that died half-way through a write) replaces its earlier output
instead of adding to it.  Files that fail their gate are not written; they
are listed under ``<target>.pending`` and their records wait under
``<target>.held``, so that :meth:`BatchLoader.retry_pending` can load them later,
also when the files themselves were archived.

Batches leave small files.  A loader with ``merge_every`` merges them on its way (see
:mod:`sparkintake.streaming.compaction`).

Record order within a file comes from the scan itself: the split's start
offset and the row's position within its task, which is stable for a given
file split.  No shuffle or join is needed to order lines.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.operators.validate import is_valid, quality_counts
from sparkintake.plans.feeds import prepare_delimited, raw_columns, target_columns
from sparkintake.plans.ingest import protect, reject_frame
from sparkintake.sinks.shared import keep
from sparkintake.spec import FeedSpec
from sparkintake.streaming.compaction import merge_batches, read_target

_ROW_BITS = 33


def line_positions(df: DataFrame, block_col: str = "_block") -> Column:
    """An order-preserving position for lines of a text scan, per file.

    ``block * 2^33 + row index within the task``: a file split is read by
    one task in order, and splits of one file are ordered by their start
    offset.  Positions have gaps, which the record operators allow.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (F.col(block_col).cast("decimal(38,0)") * F.lit(1 << _ROW_BITS) + row).cast("decimal(38,0)")


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """Folders are listed by a few tasks for each core; Spark's own setting is restored after.

    By default every folder gets a task.  A stream lists its landing zone at each start and
    the files of each batch, so with a folder for every delivery those tasks would outlast the loads.
    """
    previous = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, previous)


def text_file_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    line_sep: str = "\n",
    source_file: Callable[[Column], Column] | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream lines of new files under ``landing`` as ``(file_path, _block, value)``.

    ``source_file`` maps the file URI to the path used for patterns and
    lineage (default: the URI itself).  With ``archive_dir`` processed files
    are moved there by Spark after their batch commits (best effort).
    """
    reader = spark.readStream.format("text").option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    with _few_listing_tasks(spark):
        lines = reader.load(landing)
    uri = F.col("_metadata.file_path")
    return lines.select(
        (source_file(uri) if source_file else uri).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
    )


def files_per_batch(waiting: int, least: int, batches: int = 10) -> int:
    """How many of ``waiting`` files a batch should take: ``least``, or more where they would fill over ``batches`` batches.

    Each batch costs some jobs and writes whatever it holds.  With a fixed number of files
    a large backlog would spend its time on them.
    """
    return max(least, -(-waiting // batches))


@dataclass
class BatchLoader:
    """Writes one micro-batch of a feed: gated, protected, idempotent by batch id.

    After every ``merge_every`` batches, the new ones are merged by ``merge_column``.
    """

    spec: FeedSpec
    target: str
    key: str | None = None
    merge_every: int | None = None
    merge_column: str = "feed_date"

    @property
    def rejects(self) -> str:
        return self.target.rstrip("/") + ".rejected"

    @property
    def pending(self) -> str:
        return self.target.rstrip("/") + ".pending"

    @property
    def quality(self) -> str:
        return self.target.rstrip("/") + ".quality"

    @property
    def held(self) -> str:
        return self.target.rstrip("/") + ".held"

    def _records(self, batch: DataFrame) -> DataFrame:
        return batch.select("file_path", line_positions(batch).alias("pos"), "value")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write(self._records(batch), batch_id)
        if self.merge_every and (batch_id + 1) % self.merge_every == 0:
            merge_batches(batch.sparkSession, self.target, self.merge_column)

    def pending_files(self, spark: SparkSession) -> DataFrame:
        """The ``source_file`` of every file that failed its gate and was not loaded since."""
        loaded = spark.read.parquet(self.quality).where("batch_id < 0").select(F.col("file_path").alias("source_file"))
        return spark.read.parquet(self.pending).select("source_file").distinct().join(loaded, "source_file", "left_anti")

    def retry_pending(self, spark: SparkSession) -> None:
        """Load the pending files that pass the gate now, after a change of the feed's options; the others stay pending.

        Retries count down from batch -1.  The counts are written last, so a retry
        that died is not seen as done, and the next one replaces what it wrote.
        """
        last = spark.read.parquet(self.quality).agg(F.min("batch_id")).first()[0]
        waiting = self.pending_files(spark).withColumnRenamed("source_file", "file_path")
        held = spark.read.parquet(self.held).select("file_path", "pos", "value").join(waiting, "file_path", "left_semi")
        self._write(held, min(last or 0, 0) - 1)

    def _write(self, records: DataFrame, batch_id: int) -> None:
        spec, retry = self.spec, batch_id < 0
        flagged = keep(prepare_delimited(records, spec), "stream-batch")
        files = records.select("file_path").distinct()
        counts = keep(quality_counts(flagged, files=files).withColumn(
            "passed", F.lit(not spec.validating) | (F.col("error_pct") <= F.lit(spec.error_threshold_pct))
        ), "stream-counts")
        failing = counts.where(~F.col("passed")).select(F.col("file_path").alias("source_file"))
        kept = flagged.join(failing, "source_file", "left_anti")
        out = protect(kept.where(is_valid()), spec, target_columns(spec), self.key)
        part = f"batch_id={batch_id}"
        out.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.target}/{part}")
        rejected = reject_frame(kept.where(~is_valid()), raw_columns(spec), self.key, spec)
        rejected.write.mode("overwrite").parquet(f"{self.rejects}/{part}")
        if not retry:
            failed = failing.withColumnRenamed("source_file", "file_path")
            held = records.where(F.lit(False)) if failing.isEmpty() else records.join(failed, "file_path", "left_semi")
            held.write.mode("overwrite").parquet(f"{self.held}/{part}")
            failing.write.mode("overwrite").parquet(f"{self.pending}/{part}")
        judged = counts.where("passed") if retry else counts
        judged.write.mode("overwrite").parquet(f"{self.quality}/{part}")


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> None:
    """Run ``write_batch`` over the stream until no new file remains, resuming from ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _few_listing_tasks(stream.sparkSession):
        query = writer.start()
        query.awaitTermination()
