"""Manifest reconciliation on a made-up landing folder with a missing and an unlisted file."""

import datetime as dt
import os
import uuid

from sparkintake.plans.jobs import reconcile_manifest


def test_missing_and_unlisted_files(spark, scratch):
    root = os.path.join(scratch, "landing-" + uuid.uuid4().hex[:8])
    when = dt.datetime(2026, 11, 1, 6, 0)

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    # Made-up deliveries: a.dat listed and present, b.dat listed but absent, c.dat present but unlisted.
    table("landed_files", [("/in/a.dat", "demo", when, "none", "UTF-8", None), ("/in/b.dat", "demo", when, "none", "UTF-8", None)],
          "file_path string, dataset string, landed_at timestamp_ntz, compression string, encoding string, run_id string")
    table("landed_lines", [("/in/a.dat", 1, "x"), ("/in/a.dat", 2, "y"), ("/in/c.dat", 1, "z")], "file_path string, pos bigint, value string")
    table("json_lines", [], "file_path string, pos bigint, value string")
    table("raw_blobs", [], "path string, modification_time timestamp_ntz, length bigint, content binary")
    table("member_snapshots", [], "snapshot_path string, member_id string")
    table("feed_specs", [("demo", "landed_lines", "/in/.*\\.dat")], "dataset string, source_table string, file_pattern string")
    table("feed_columns", [], "dataset string, ordinal int, column_name string, data_type string, role string")

    got = {r["file_path"]: (r["dataset"], r["status"], r["source_rows"]) for r in reconcile_manifest(spark, root).collect()}
    assert got == {
        "/in/a.dat": ("demo", "ok", 2),
        "/in/b.dat": ("demo", "missing", 0),
        "/in/c.dat": ("demo", "unlisted", 1),
    }


def test_resent_files_have_the_same_records_in_order(spark, tmp_path):
    from sparkintake.plans.jobs import resent_files

    files = {"/b": ["x", "", "y"], "/a": ["x", "", "y"], "/c": ["y", "", "x"], "/d": ["x", "", "y "], "/e": ["x"], "/f": ["x", "", "y"]}
    rows = [(path, 10 * i + len(path) + ord(path[1]), v) for path, values in files.items() for i, v in enumerate(values)]
    spark.createDataFrame(rows, "file_path string, pos long, value string").write.parquet(str(tmp_path / "landed_lines.parquet"))
    assert sorted(map(tuple, resent_files(spark, str(tmp_path)).collect())) == [("/b", "/a", 3), ("/f", "/a", 3)]
