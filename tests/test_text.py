from pyspark.sql import functions as F

from sparkintake.functions.text import normalize_field, parse_layout, slice_layout, split_keep_empty
import pytest


def _norm(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(normalize_field(F.col("v"))).collect()]


def test_normalize_trims_strips_one_quote_pair_and_nulls_empty(spark):
    values = ['  "abc"  ', '"a"b"', '"abc', 'abc"', '"', '""', "\t x \r", "", "   ", '" spaced "', '""inner""', None]
    assert _norm(spark, values) == ["abc", 'a"b', '"abc', 'abc"', None, None, "x", None, None, "spaced", '"inner"', None]


def test_split_keeps_empty_and_trailing_fields(spark):
    df = spark.createDataFrame([("a||b|",), ('"x|y"|z',), ("",)], "v string")
    got = [r[0] for r in df.select(split_keep_empty(F.col("v"), r"\|")).collect()]
    assert got == [["a", "", "b", ""], ['"x', 'y"', "z"], [""]]


def test_fixed_width_slices_cut_at_record_end(spark):
    layout = parse_layout("1|3,3|2,6|4,20|2")
    df = spark.createDataFrame([("abcdefgh",)], "v string")
    got = df.select(*slice_layout(F.col("v"), layout)).first()
    assert list(got) == ["abc", "cd", "fgh", None]


def test_layout_without_pairs_is_an_error():
    with pytest.raises(ValueError):
        parse_layout("1,2,3")
