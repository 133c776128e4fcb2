"""Incremental loads: files arriving over two runs are each loaded once; a rerun adds nothing."""

import os
import uuid

import pytest

from sparkintake.spec import ColumnSpec, FeedSpec
from sparkintake.streaming.incremental import LISTING_TASKS, files_per_batch, run_stream, text_file_stream

# A made-up two-column feed with a header and a trailer per file.
SPEC = FeedSpec(
    dataset="demo",
    file_pattern=".*/demo_[0-9]+\\.txt",
    field_delimiter="\\|",
    header_lines=1,
    footer_lines=1,
    error_threshold_pct=50.0,
    hash_column="row_hash",
    columns=(
        ColumnSpec("id", "bigint", ordinal=1),
        ColumnSpec("day", "date", format="d/M/yyyy", ordinal=2),
    ),
)


def _write(folder, name, rows):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("id|day\n" + "".join(r + "\n" for r in rows) + "EOF\n")


def test_a_backlog_takes_few_batches_however_many_files_wait(spark, scratch):
    base = os.path.join(scratch, "backlog-" + uuid.uuid4().hex[:8])
    os.makedirs(f"{base}/in")
    for n in range(12):
        _write(f"{base}/in", f"demo_{n}.txt", [])
    seen = []
    stream = text_file_stream(spark, f"{base}/in", files_per_batch(12, least=1, batches=3))
    run_stream(stream, lambda batch, _: seen.append(batch.select("file_path").distinct().count()), f"{base}/ckpt")
    assert seen == [4, 4, 4]
    assert files_per_batch(12, least=20) == 20


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    base = os.path.join(scratch, "folders-" + uuid.uuid4().hex[:8])
    for n in range(40):
        os.makedirs(f"{base}/in/day={n}")
        _write(f"{base}/in/day={n}", f"demo_{n}.txt", [])
    tracker, usual, seen = spark.sparkContext.statusTracker(), spark.conf.get(LISTING_TASKS), []
    before = set(tracker.getJobIdsForGroup(None))
    stream = text_file_stream(spark, f"{base}/in")
    listings = [tracker.getStageInfo(s).numTasks for j in set(tracker.getJobIdsForGroup(None)) - before for s in tracker.getJobInfo(j).stageIds]
    run_stream(stream, lambda batch, _: seen.append((batch.count(), batch.sparkSession.conf.get(LISTING_TASKS))), f"{base}/ckpt")
    few = 4 * spark.sparkContext.defaultParallelism
    assert listings and max(listings) <= few < 40
    assert seen == [(80, str(few))]
    assert spark.conf.get(LISTING_TASKS) == usual
