"""Database tables, tables behind a connector, and records recovered from quarantine."""

import uuid
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkintake.operators.validate import ErrorThresholdExceeded
from sparkintake.plans import loads
from sparkintake.plans.landing import Landing
from sparkintake.plans.recovery import recover_rejects
from sparkintake.sinks.snapshot_table import FORMAT, SnapshotTable
from sparkintake.sinks.writers import write_connector, write_jdbc
from test_loads import GOOD, _landing, _txn, database  # noqa: F401

KEY = "0123456789abcdef"


@pytest.fixture
def url(spark):
    """A Derby database in this process, with one small table."""
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    empty = spark.createDataFrame([], "id bigint, name string")
    empty.write.option("createTableColumnTypes", "name VARCHAR(5)").jdbc(url, "T", mode="error")
    return url


def test_a_database_write_keeps_nulls_and_happens_whole_or_not_at_all(spark, url):
    rows = spark.createDataFrame([("é", 1, "x"), (None, 2, "x"), ("", None, "x")], "NAME string, ID int, other string")
    write_jdbc(rows, url, "T")
    write_jdbc(rows.limit(1), url, "T")
    held = lambda: sorted(map(str, (tuple(r) for r in spark.read.jdbc(url, "T").collect())))
    before = held()
    assert len(before) == 4 and "(2, None)" in before
    with pytest.raises(Exception, match="(?i)truncat"):
        write_jdbc(rows.withColumn("NAME", F.lit("too long")), url, "T")
    with pytest.raises(PySparkException):
        write_jdbc(rows.withColumn("NAME", F.raise_error("lost").cast("string")), url, "T")
    assert held() == before
    write_jdbc(rows.limit(1), url, "T", mode="overwrite")
    assert len(held()) == 1
    tables = spark.read.jdbc(url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') q")
    assert [r[0] for r in tables.collect()] == ["T"]


def test_policies_that_fail_their_gate_do_not_reach_the_database(spark, small_dir, scratch, database, url):  # noqa: F811
    landing = Landing(spark, small_dir)
    landing.feeds["policies"] = landing.feed("policies").with_options(error_threshold_pct=-1.0)
    with pytest.raises(ErrorThresholdExceeded):
        loads.ingest_policies_to_database(landing, database, url, "T", f"{scratch}/policies.rejected")
    assert spark.read.jdbc(url, "T").count() == 0


def test_a_table_behind_a_connector_shows_only_whole_writes(spark, scratch):
    spark.dataSource.register(SnapshotTable)
    options = {"folder": f"{scratch}/connector-{uuid.uuid4().hex[:8]}", "table": "t"}
    rows = spark.range(0, 1000, 1, 4).select("id", (F.col("id") / 100).cast("decimal(12,2)").alias("amount"), F.when(F.col("id") % 2 == 0, "").alias("memo"))
    rows.write.format(FORMAT).options(**options).mode("append").save()
    read = lambda: spark.read.format(FORMAT).options(**options).load()
    with pytest.raises(PySparkException):
        write_connector(rows.withColumn("memo", F.when(F.col("id") == 700, F.raise_error("lost").cast("string"))), FORMAT, options)
    assert read().count() == 1000
    write_connector(rows.select(F.col("MEMO"), "amount", F.col("id").cast("string").alias("ID")).toDF("MEMO", "amount", "ID"), FORMAT, options)
    assert read().count() == 2000 and read().exceptAll(rows.unionAll(rows)).count() == 0
    assert read().where("memo is null").count() == read().where("memo = ''").count() == 1000
    rows.limit(3).write.format(FORMAT).options(**options).mode("overwrite").save()
    assert read().count() == 3
    with pytest.raises(Exception, match="there is no table 'other'"):
        spark.read.format(FORMAT).options(**options | {"table": "other"}).load()


def test_recovered_records_complete_the_feed_once(spark, scratch, small_dir, database):  # noqa: F811
    # Records made up to fail in one or several fields, or in their number.
    bad = ['never|1/2/2026|7|a|1.505|eur|WEB|"x"', "1/2/2026 07:00:00|1/2/2026|7|b|2.50", "1/2/2026 07:00:00|1/2/2026|7|b|2.50", "||7.5|c|1|EUR|WEB|note|more"]
    landing = Landing(spark, _landing(spark, scratch, small_dir, {_txn(1): [GOOD.format("good")] * 96 + bad}))
    spec = landing.feed("txn").with_options(error_threshold_pct=10.0)
    loads.load_feed(landing, spec, database, KEY, load_id="2026")
    for _ in range(2):
        found = recover_rejects(landing, spec, database, "2026", KEY)
    rows = {r.txn_ref: r for r in found.collect()}
    assert found.count() == 4 and found.where("txn_ref = 'b'").count() == 2
    assert (rows["a"].txn_ts, rows["a"].amount, rows["a"].memo, rows["a"].failed_columns) == (None, None, "x", ["txn_ts", "amount"])
    assert (rows["b"].amount, rows["b"].memo, rows["b"].failed_columns, rows["b"].feed_hour) == (Decimal("2.50"), None, [], 1)
    assert (rows["c"].account_id, rows["c"].memo, rows["c"].failed_columns) == (None, "note", ["account_id"])
    target = spark.table(f"{database}.{spec.target_table}")
    assert target.count() == 100 == target.select("source_file", "record_pos").distinct().count()
    assert target.where("memo in ('x', 'note')").count() == 0
