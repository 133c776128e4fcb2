import gzip
import io
import zipfile

from pyspark.sql import functions as F
import pytest
from sparkintake.sources.blobs import gzip_lines, text_records, zip_lines
from sparkintake.sources.structured import parse_json_records, parse_xml_elements, xml_elements

BLOB = "path string, content binary"


def test_literal_multi_character_delimiter(spark):
    content = "a\x01b.*\x02\x02c\nd\x02".encode("latin-1") + b"\xe9\x02"
    df = spark.createDataFrame([("/p/1", bytearray(content))], BLOB)
    rows = [tuple(r) for r in text_records(df, "\x02", "ISO-8859-1").collect()]
    assert rows == [("/p/1", 1, "a\x01b.*"), ("/p/1", 2, "c\nd"), ("/p/1", 3, "é")]
    star = text_records(spark.createDataFrame([("/p/2", bytearray(b"x.*y.*"))], BLOB), ".*", "UTF-8")
    assert [r[2] for r in star.collect()] == ["x", "y"]


def test_empty_file_is_an_error(spark):
    df = spark.createDataFrame([("/p/empty", bytearray(b""))], BLOB)
    with pytest.raises(Exception):
        text_records(df, "\n").collect()


def test_gzip_and_zip_lines(spark):
    text = b"h1\r\n\nrow1\nrow2\n"
    gz = gzip.compress(text)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("first.dat", text)
        zf.writestr("second.dat", b"ignored\n")
    df = spark.createDataFrame([("/a.gz", bytearray(gz)), ("/b.zip", bytearray(buf.getvalue()))], BLOB)
    g = [tuple(r) for r in gzip_lines(df.where(F.col("path").endswith(".gz"))).collect()]
    assert g == [("/a.gz", 1, "h1\r"), ("/a.gz", 2, "row1"), ("/a.gz", 3, "row2")]
    z = [tuple(r) for r in zip_lines(df.where(F.col("path").endswith(".zip"))).collect()]
    assert z == [("/b.zip", "first.dat", 1, "h1\r"), ("/b.zip", "first.dat", 2, "row1"), ("/b.zip", "first.dat", 3, "row2")]


def test_json_keys_merge_ignoring_case_and_corrupt_kept(spark):
    # Made-up member documents for the test.
    rows = [
        ("/j", 1, '{"_id":"a","Index":1,"Name":{"First":"X"},"Tags":["t"],"Friends":[{"Id":1,"Name":"p"}]}'),
        ("/j", 2, '{"_id":"b","index":2,"name":{"first":"Y"},"tags":[],"a.b c":3}'),
        ("/j", 3, '{"_id":"c", "trunc'),
    ]
    df = spark.createDataFrame(rows, "file_path string, pos bigint, value string")
    out = parse_json_records(df).orderBy("pos")
    assert {"index", "name", "tags", "friends", "a.b c", "corrupt_record"} <= set(out.columns)
    got = [(r["_id"], r["index"], r["name"]["first"] if r["name"] else None, r["corrupt_record"]) for r in out.collect()]
    assert got == [("a", 1, "X", None), ("b", 2, "Y", None), (None, None, None, '{"_id":"c", "trunc')]
    with pytest.raises(Exception):
        parse_json_records(df, mode="FAILFAST").collect()
    assert parse_json_records(df, mode="DROPMALFORMED").count() == 2


def test_xml_items_without_root(spark):
    # Made-up XML items for the test.
    text = "<item><_id>a</_id><index>1</index><tags>x</tags><tags>y</tags><friends><id>1</id></friends></item>\n<item><_id>b</_id><index>2</index><friends><id>1</id></friends><friends><id>2</id></friends></item>"
    df = spark.createDataFrame([("/x.xml", bytearray(text.encode()))], BLOB)
    out = parse_xml_elements(xml_elements(df, "item")).orderBy("pos")
    rows = out.collect()
    assert [r["pos"] for r in rows] == [1, 2]
    assert rows[0]["tags"] == ["x", "y"] and rows[1]["tags"] is None
    assert [f["id"] for f in rows[0]["friends"]] == [1] and [f["id"] for f in rows[1]["friends"]] == [1, 2]
