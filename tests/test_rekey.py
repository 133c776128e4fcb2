"""Changing the key of a stored table.  Names and keys are made up for the test."""

import uuid

import pytest
from pyspark.sql import functions as F

from sparkintake.functions.protect import decrypt, encrypt
from sparkintake.sinks import rekey
from sparkintake.sinks.writers import save_table

OLD, NEW = "old-key-for-tests-0123456789abcd", "new-key-for-tests-0123456789abcd"
ROWS = [(1, "Zoë"), (2, ""), (3, None), (3, None), (4, "x" * 5000)]


@pytest.fixture
def table(spark):
    name = "rekeyed_" + uuid.uuid4().hex[:8]
    save_table(spark.createDataFrame(ROWS, "id int, name string").withColumn("name", encrypt(F.col("name"), OLD)), name)
    return name


def opened(spark, table, key):
    return sorted(map(tuple, spark.table(table).withColumn("name", decrypt(F.col("name"), key)).collect()), key=str)


def test_only_the_new_key_opens_the_table(spark, table):
    after = rekey.rotate_key(spark, table, ["name"], OLD, NEW)
    assert opened(spark, table, NEW) == sorted(ROWS, key=str)
    assert after.where(rekey.opens(["name"], OLD)).isEmpty()
    assert after.where(rekey.opens(["name"], NEW)).count() == 3


def test_a_value_under_another_key_leaves_the_table(spark, table):
    save_table(spark.createDataFrame([(9, "other")], "id int, name string").withColumn("name", encrypt(F.col("name"), NEW)), table)
    before = sorted(map(str, spark.table(table).collect()))
    with pytest.raises(Exception, match="does not open under the old key"):
        rekey.rotate_key(spark, table, ["name"], OLD, NEW)
    assert sorted(map(str, spark.table(table).collect())) == before


@pytest.mark.parametrize("steps,key", [(0, OLD), (1, NEW)])
def test_a_stopped_change_leaves_a_table_that_one_key_opens(spark, table, monkeypatch, steps, key):
    point, done = rekey._point, []

    def stopping(*args):
        if len(done) == steps:
            raise RuntimeError("stopped")
        done.append(point(*args))

    monkeypatch.setattr(rekey, "_point", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        rekey.rotate_key(spark, table, ["name"], OLD, NEW)
    assert opened(spark, table, key) == sorted(ROWS, key=str)


def test_partitioned_tables_are_refused(spark, table):
    save_table(spark.table(table), table + "_parts", partition_by=["id"])
    with pytest.raises(ValueError, match="partitioned"):
        rekey.rotate_key(spark, table + "_parts", ["name"], OLD, NEW)
