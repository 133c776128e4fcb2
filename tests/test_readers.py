"""File-based readers: CSV by position and by header, and the column-subset check."""

import os
import uuid

import pytest
from pyspark.sql import types as T

from sparkintake.operators.conform import rename_columns
from sparkintake.sources.structured import UnknownSourceColumns, read_checked, read_csv_header, read_csv_positional

COLUMNS = ["start_flag", "keycol", "valuecol"]


def _folder(scratch, label):
    path = os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def test_csv_by_position_and_by_header(spark, scratch):
    folder = _folder(scratch, "csv")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("start_flag,keycol,valuecol\naa,1,\"x,y\"\nbb,2\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("VALUECOL,Start_Flag,keycol\nz,cc,3\n")
    positional = read_csv_positional(spark, os.path.join(folder, "a.csv"), ["c1", "c2", "c3"])
    assert [tuple(r) for r in positional.collect()] == [
        ("start_flag", "keycol", "valuecol"), ("aa", "1", "x,y"), ("bb", "2", None)
    ]
    by_header = sorted(tuple(r) for r in read_csv_header(spark, os.path.join(folder, "b.csv"), COLUMNS).collect())
    assert by_header == [("cc", "3", "z")]


def test_read_refuses_columns_the_target_lacks(spark, scratch):
    folder = os.path.join(scratch, f"orc-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(1, "a")], "ID bigint, extra string").write.orc(folder)
    target = T.StructType([T.StructField("id", T.LongType())])
    with pytest.raises(UnknownSourceColumns, match="extra"):
        read_checked(spark, "orc", folder, target)
    wide = T.StructType([T.StructField("id", T.LongType()), T.StructField("Extra", T.StringType())])
    assert read_checked(spark, "orc", folder, wide).count() == 1


def test_rename_ignores_unknown_keys(spark):
    df = spark.createDataFrame([(1, "x")], "`src.id` int, `a b` string")
    out = rename_columns(df, {"src.id": "id", "missing": "m"})
    assert out.columns == ["id", "a b"]


def test_patterns_match_the_path_inside_a_uri(spark):
    from sparkintake.operators.records import match_files

    paths = ["file:///landing/a b/x+1.dat".replace(" ", "%20"), "s3a://bucket/landing/a b/x+1.dat", "/landing/a b/x+1.dat", "/other/x+1.dat"]
    records = spark.createDataFrame([(p, 1, "v") for p in paths], "file_path string, pos long, value string")
    assert match_files(records, r"/landing/a b/x\+\d\.dat").count() == 3


def test_wide_csv_headers_and_doubled_quotes(spark):
    from sparkintake.plans.jobs import parse_csv_with_header

    header = ",".join(f"h{i}" for i in range(14))
    row = ",".join(["\"say \"\"hi\"\"\""] + [str(i) for i in range(1, 14)])
    records = spark.createDataFrame([("f", 1, header), ("f", 2, row)], "file_path string, pos long, value string")
    assert [tuple(r)[2:] for r in parse_csv_with_header(records, ["h13", "h0"]).collect()] == [("13", 'say "hi"')]


def test_a_self_closing_element_is_its_own_row(spark):
    from sparkintake.sources.structured import xml_elements

    blobs = spark.createDataFrame([("f", bytearray(b'<item k="1"/><item><a>2</a></item>'))], "path string, content binary")
    assert [r.value for r in xml_elements(blobs, "item").collect()] == ['<item k="1"/>', "<item><a>2</a></item>"]


def test_an_unknown_write_mode_is_an_error(spark):
    import pytest

    from sparkintake.sinks.writers import save_table

    with pytest.raises(ValueError, match="mode"):
        save_table(spark.range(1), "never_written", mode="delta")


def test_values_that_are_not_objects_are_kept_aside(spark):
    from sparkintake.sources.structured import parse_json_records

    values = ['{"Id": 1}', "[]", "5", "", '[{"id": 2}]', '{"id": 3', ' {"id": 4}']
    records = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_path string, pos long, value string")
    parsed = {r["pos"]: (r["id"], r["corrupt_record"]) for r in parse_json_records(records).collect()}
    assert parsed == {i: (None, v) for i, v in enumerate(values)} | {0: (1, None), 6: (4, None)}
    assert parse_json_records(records, mode="DROPMALFORMED").count() == 2


def test_archives_are_read_in_batches():
    import gzip
    import io
    import zipfile

    import pandas as pd

    from sparkintake.sources.blobs import _gunzip_batches, _unzip_batches

    lines = "".join(f"row {i}\r\n\n" for i in range(25_000)).encode()
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("a.dat", lines)
    for read, content in [(_gunzip_batches, gzip.compress(lines)), (_unzip_batches, packed.getvalue())]:
        frames = list(read([pd.DataFrame({"path": ["f"], "content": [content]})], "UTF-8"))
        assert [len(f) for f in frames] == [10_000, 10_000, 5_000]
        assert tuple(frames[-1].iloc[-1][["pos", "value"]]) == (25_000, "row 24999\r")
