"""Loads from a small landing zone whose records are made up for these tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from sparkintake.operators.validate import ErrorThresholdExceeded, enforce_error_threshold
from sparkintake.plans import documents, jobs, loads
from sparkintake.plans.landing import Landing
from sparkintake.sinks.writers import write_partitioned

GOOD = '"1/2/2026 07:00:00"|"1/2/2026"|"7"|"{}"|"1.50"|"EUR"|"WEB"|"note"'
BAD = '"never"|"1/2/2026"|"7"|"{}"|"1.50"|"EUR"|"WEB"|"note"'


def _txn(hour):
    return f"/landing/txn/2026/02/01/txn_20260201_{hour:02d}00_1.dat"


def _landing(spark, scratch, small_dir, txn_files, json_values=(), run_id="r1"):
    """A landing zone with the known feeds, the given txn records by file, and one JSON file."""
    folder = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    for name in ("feed_specs", "feed_columns"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    lines = [(path, i, v) for path, records in txn_files.items() for i, v in enumerate(["header", *records, "trailer"])]
    spark.createDataFrame(lines, "file_path string, pos long, value string").write.parquet(f"{folder}/landed_lines.parquet")
    files = [(path, "txn", "none", run_id) for path in txn_files]
    spark.createDataFrame(files, "file_path string, dataset string, compression string, run_id string").write.parquet(f"{folder}/landed_files.parquet")
    values = [("/landing/members_json/a.json", i, v) for i, v in enumerate(json_values)]
    spark.createDataFrame(values, "file_path string, pos long, value string").write.parquet(f"{folder}/json_lines.parquet")
    return folder


@pytest.fixture
def database(spark, scratch):
    name = f"loads_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}.db'")
    return name


def test_a_file_without_records_is_counted_and_passes(spark, scratch, small_dir):
    folder = _landing(spark, scratch, small_dir, {_txn(1): [], _txn(2): [GOOD.format("a"), BAD.format("b")]})
    counts = {r["file_path"]: tuple(r)[1:] for r in jobs.txn_quality_counts(spark, folder).collect()}
    assert counts == {_txn(1): (0, 0, 0, 0), _txn(2): (2, 1, 1, 50)}
    assert {r["source_file"]: r["passed"] for r in jobs.txn_gate(spark, folder).collect()} == {_txn(1): True, _txn(2): False}


def test_a_failed_gate_leaves_nothing_but_its_history(spark, scratch, small_dir, database):
    folder = _landing(spark, scratch, small_dir, {_txn(1): [GOOD.format("a")], _txn(2): [BAD.format("b")]})
    landing = Landing(spark, folder)
    with pytest.raises(ErrorThresholdExceeded):
        loads.load_feed(landing, landing.feed("txn"), database)
    assert not spark.catalog.tableExists(f"{database}.curated_txns")
    assert [(r["status"], r["files"], r["rows_written"]) for r in loads.load_history(spark, database).collect()] == [("gate_failed", 2, 0)]


def test_every_breaching_file_is_listed(spark):
    counts = spark.range(25).select(F.format_string("f%02d", "id").alias("file_path"), F.lit(50).alias("error_pct"))
    with pytest.raises(ErrorThresholdExceeded) as failure:
        enforce_error_threshold(counts, 5.0)
    listed = str(failure.value).rsplit(" ", 1)[1]
    assert spark.read.parquet(listed).count() == 25 == failure.value.count


def test_loading_a_run_again_replaces_its_rows_and_rejects(spark, scratch, small_dir, database):
    many = [GOOD.format(i) for i in range(20)]
    first = _landing(spark, scratch, small_dir, {_txn(1): many + [BAD.format("x")]})
    for _ in range(2):
        assert loads.ingest_run_folder(spark, first, database, "r1").count() == 20
        rejects = spark.read.parquet(f"{scratch}/{database}.db/curated_txns_runs.rejected")
        assert [tuple(r) for r in rejects.select("txn_ref", "run_id").collect()] == [("x", "r1")]
    other = _landing(spark, scratch, small_dir, {_txn(3): many[:1]}, run_id="r2")
    loads.ingest_run_folder(spark, other, database, "r2")
    emptied = _landing(spark, scratch, small_dir, {_txn(1): []})
    assert loads.ingest_run_folder(spark, emptied, database, "r1").count() == 0
    assert spark.table(f"{database}.curated_txns_runs").count() == 1


def test_added_and_renamed_columns_reach_the_target(spark, scratch, small_dir, database):
    landing = Landing(spark, _landing(spark, scratch, small_dir, {_txn(1): [GOOD.format("a")]}))
    spec = landing.feed("txn").with_options(encrypt_columns=(), hash_column=None)
    added = {"batch_owner": F.lit("ops"), "cents": (F.col("amount") * 100).cast("long")}
    _, table = loads.load_feed(landing, spec, database, added=added, renames={"txn_ref": "reference"})
    assert [tuple(r) for r in spark.table(table).select("reference", "batch_owner", "cents").collect()] == [("a", "ops", 150)]


def test_undeclared_fields_do_not_multiply_members(spark, scratch, small_dir, database):
    member = '{"_id": "%s", "Tags": ["a", "b"], "Name": {"First": "Ann"}, "Scores": [1, 2, 3], "Friends": [{"Id": 1, "Pets": ["x", "y"]}]}'
    folder = _landing(spark, scratch, small_dir, {_txn(1): []}, [member % i for i in range(20)] + ["[]"])
    rows = documents.ingest_member_json(spark, folder, database, "0123456789abcdef")
    assert rows.count() == 40
    assert {tuple(r) for r in rows.select("name_first", "tags", "friends_id").collect()} == {("Ann", "a", 1), ("Ann", "b", 1)}
    assert [(r["target_table"], r["rows_rejected"]) for r in loads.load_history(spark, database).collect()] == [(Landing(spark, folder).feed("members_json").target_table, 1)]


def test_loading_under_the_same_id_again_changes_nothing(spark, scratch, small_dir, database):
    landing = Landing(spark, _landing(spark, scratch, small_dir, {_txn(1): [GOOD.format(i) for i in range(30)] + [BAD.format("x")]}))
    spec = landing.feed("txn")
    for load_id in ("one", "two", "one"):
        loads.load_feed(landing, spec, database, load_id=load_id)
    rows = spark.table(f"{database}.curated_txns").groupBy("load_id").count()
    rejects = spark.read.parquet(f"{scratch}/{database}.db/curated_txns.rejected").groupBy("load_id").count()
    assert {tuple(r) for r in rows.collect()} == {("one", 30), ("two", 30)}
    assert {tuple(r) for r in rejects.collect()} == {("one", 1), ("two", 1)}


def test_an_id_is_not_loaded_twice_into_a_table_without_its_partition(spark, scratch, small_dir, database):
    landing = Landing(spark, _landing(spark, scratch, small_dir, {_txn(1): [GOOD.format("a")]}))
    spec = landing.feed("txn").with_options(partition_columns=())
    loads.load_feed(landing, spec, database, load_id="one")
    spark.table(f"{database}.curated_txns").write.saveAsTable(f"{database}.older")
    with pytest.raises(ValueError, match="already has rows"):
        loads.load_feed(landing, spec.with_options(target_table="older"), database, load_id="one")
    loads.load_feed(landing, spec.with_options(target_table="older"), database, load_id="two")
    assert spark.table(f"{database}.older").count() == 2


def test_changes_are_found_after_renames_and_derived_values(spark, scratch, small_dir, database):
    lower = GOOD.replace("EUR", "eur")
    records = [GOOD.format(i) for i in range(30)] + [lower.format(i) for i in range(3)] + [BAD.format("x")]
    folder = _landing(spark, scratch, small_dir, {_txn(1): records[:25], _txn(2): records[25:], _txn(3): []})
    options = {"renames": {"currency": "code"}, "derived": {"code": "upper(code)"}}
    landing, table = Landing(spark, folder), f"{database}.target"
    spec = landing.feed("txn").with_options(hash_column=None, encrypt_columns=(), target_table="target", error_threshold_pct=50.0)
    loads.load_feed(landing, spec, database, load_id="first", without=spark.createDataFrame([(_txn(2),)], "file_path string"), added={"loaded_at": F.localtimestamp()}, **options)
    with pytest.raises(ErrorThresholdExceeded):
        loads.append_txn_changes(spark, folder, table, **options)
    assert spark.table(table).count() == 25
    passing = _landing(spark, scratch, small_dir, {_txn(1): records[:25], _txn(2): records[25:] + [GOOD.format(i) for i in range(40)]})
    assert loads.append_txn_changes(spark, passing, table, "second", **options).count() == 15
    assert loads.append_txn_changes(spark, passing, table, "third", **options).count() == 0
    assert spark.table(table).select("txn_ref", "code").distinct().count() == spark.table(table).count() == 40
    assert {r.txn_ref for r in spark.read.parquet(f"{scratch}/{database}.db/target.rejected").collect()} == {"x"}


def test_partitions_of_many_tasks_are_few_files(spark, scratch):
    rows = spark.range(0, 4000, 1, 40).select("id", (F.col("id") % 3).alias("day"))
    path = write_partitioned(rows, f"{scratch}/few-{uuid.uuid4().hex[:8]}", "day")
    assert len(spark.read.parquet(path).inputFiles()) <= 6 and spark.read.parquet(path).count() == 4000
