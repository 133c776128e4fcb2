import uuid

from pyspark.sql import types as T

from sparkintake.sinks.writers import append_table, new_changes, replace_partitions, save_table, write_jdbc, write_rejects
from sparkintake.operators.conform import add_audit_columns, conform_to_schema, derive_columns
import pytest


def _db(spark, scratch):
    name = "t_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}.db'")
    return name


def test_append_overwrite_and_replace_partitions(spark, scratch):
    t = f"{_db(spark, scratch)}.tbl"
    df = spark.createDataFrame([(1, "a", "p1"), (2, "b", "p2")], "id int, v string, part string")
    save_table(df, t, partition_by=["part"])
    append_table(df.select("part", "v", "id"), t)
    assert spark.table(t).count() == 4
    replace_partitions(spark.createDataFrame([(9, "z", "p1")], "id int, v string, part string"), t)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(2, "b", "p2"), (2, "b", "p2"), (9, "z", "p1")]
    save_table(spark.createDataFrame([(5, "q", "p3")], "id int, v string, part string"), t, mode="overwrite")
    assert [tuple(r) for r in spark.table(t).collect()] == [(5, "q", "p3")]


def test_rejects_get_safe_names(spark, scratch):
    df = spark.createDataFrame([("x", 1)], "`a b;c` string, `d=e` int")
    path = write_rejects(df, f"{scratch}/tgt_{uuid.uuid4().hex[:6]}.rejected")
    assert spark.read.parquet(path).columns == ["a_b_c", "d_e"]


def test_new_changes_is_null_safe_and_idempotent(spark):
    target = spark.createDataFrame([("a", None), ("b", 1)], "k string, v int")
    incoming = spark.createDataFrame([("a", None, "f2"), ("a", None, "f1"), ("b", 2, "f1"), ("b", 2, "f3"), ("c", None, "f1")], "k string, v int, source_file string")
    fresh = new_changes(incoming, target, ["k", "v"])
    assert sorted(tuple(r) for r in fresh.collect()) == [("b", 2, "f1"), ("c", None, "f1")]
    again = new_changes(incoming, target.unionByName(fresh.select("k", "v")), ["k", "v"])
    assert again.count() == 0


def test_conform_derive_and_audit(spark):
    df = spark.createDataFrame([("1", "2026-01-02", "x", " eur ")], "ID string, D string, junk string, cur string")
    out = conform_to_schema(df, "id bigint, d date, cur string, missing int")
    assert out.columns == ["id", "d", "cur", "missing"] and out.first()["id"] == 1
    der = derive_columns(df, {"cur": "upper(trim(cur))", "junk": "concat(cur, '-')"}).first()
    assert der["cur"] == "EUR" and der["junk"] == " eur -"
    target = T.StructType(out.schema.fields + [T.StructField("load_id", T.StringType())])
    aud = add_audit_columns(out, {"load_id": "null", "cur": "x"}, target).first()
    assert aud["load_id"] is None and aud["cur"] == " eur "
    with pytest.raises(ValueError):
        add_audit_columns(out, {"nope": "1"}, target)


def test_jdbc_write_conforms_to_database_schema(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:6]};create=true"
    spark.createDataFrame([], "id bigint, name string").write.option("createTableColumnTypes", "name VARCHAR(20)").jdbc(url, "T", mode="overwrite")
    df = spark.createDataFrame([("x", "7", "extra")], "NAME string, ID string, other string")
    write_jdbc(df, url, "T")
    assert [tuple(r) for r in spark.read.jdbc(url, "T").collect()] == [(7, "x")]
