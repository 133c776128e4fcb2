"""Loading folders of real files: every file is loaded by its feed or reported, and JSON arrays give their elements."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import types as T

from sparkintake.operators.validate import ErrorThresholdExceeded
from sparkintake.plans.landing import FileLanding
from sparkintake.plans.loads import load_folder
from sparkintake.sources.structured import read_json_arrays


@pytest.fixture
def folder(spark, scratch):
    """A made-up feed of two columns, its configuration, and a folder for its files."""
    base = Path(scratch) / f"folder {uuid.uuid4().hex[:8]}"
    (base / "in/a").mkdir(parents=True)
    spec = [("demo", "landed_lines", "/a/.*[.]txt", 1, 50.0, "demo_rows")]
    spark.createDataFrame(spec, "dataset string, source_table string, file_pattern string, header_lines int, error_threshold_pct double, target_table string").write.parquet(f"{base}/feed_specs.parquet")
    columns = [("demo", 1, "id", "bigint"), ("demo", 2, "name", "string")]
    spark.createDataFrame(columns, "dataset string, ordinal int, column_name string, data_type string").write.parquet(f"{base}/feed_columns.parquet")
    return base


def _database(spark):
    name = "folder_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {name}")
    return name


def test_every_file_is_loaded_or_reported(spark, folder):
    (folder / "in/a/one day.txt").write_text("id,name\n1,x\n2,y\nz,z\n")
    (folder / "in/a/empty.txt").write_text("")
    (folder / "in/notes.txt").write_text("hello\n")
    database = _database(spark)
    report = load_folder(FileLanding(spark, f"{folder}/in", str(folder)), database)
    assert {tuple(r) for r in report.collect()} == {
        ("/a/one day.txt", "demo", "loaded", 2, 1), ("/a/empty.txt", "demo", "loaded", 0, 0), ("/notes.txt", None, "unclaimed", 0, 0),
    }
    assert sorted(r.id for r in spark.table(f"{database}.demo_rows").collect()) == [1, 2]


def test_a_failing_file_stops_the_folder_before_any_write(spark, folder):
    (folder / "in/a/good.txt").write_text("id,name\n1,x\n")
    (folder / "in/a/bad.txt").write_text("id,name\nx,x\n")
    database = _database(spark)
    with pytest.raises(ErrorThresholdExceeded):
        load_folder(FileLanding(spark, f"{folder}/in", str(folder)), database)
    assert not spark.catalog.tableExists(f"{database}.demo_rows")


def test_json_arrays_give_one_row_per_element(spark, folder):
    (folder / "in/a.json").write_text('[\n {"Id": 1,\n "who": {"First": "A\\u00e9"}, "tags": []},\n {"id": 2, "other": [1]}\n]\n')
    (folder / "in/b.json").write_text("[]")
    schema = T.StructType.fromDDL("id bigint, who struct<first:string,last:string>, tags array<struct<k:string>>, gone string")
    rows = read_json_arrays(spark, f"{folder}/in", schema).orderBy("element").collect()
    assert [(r.element, r.id, r.who and tuple(r.who), r.tags, r.gone) for r in rows] == [(1, 1, ("A\u00e9", None), [], None), (2, 2, None, None, None)]


def test_a_file_that_arrives_during_a_load_waits_for_the_next(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("one\n")
    landing = FileLanding(spark, str(folder), str(tmp_path))
    assert landing.table("landed_lines").count() == 1
    (folder / "b.txt").write_text("two\n")
    assert [r.file_path for r in landing.all_files().collect()] == ["/a.txt"]
    assert landing.table("landed_lines").count() == 1
