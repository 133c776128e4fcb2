from pyspark.sql import functions as F
from pyspark.sql import types as T
import pytest

from sparkintake.operators.validate import (
    Check,
    ErrorThresholdExceeded,
    TypedColumn,
    enforce_error_threshold,
    flag,
    quality_counts,
    split_rejects,
)


def _flagged(spark, rows, validating=True):
    df = spark.createDataFrame(rows, "source_file string, a string, b string")
    cols = [TypedColumn("a", F.col("a"), T.LongType()), TypedColumn("b", F.col("b"), T.DateType(), "d/M/yyyy")]
    return flag(df, cols, [Check("b_missing", F.col("b").isNull())], validating, keep=["source_file"])


def test_flag_split_and_counts(spark):
    rows = [("f1", "1", "1/2/2026"), ("f1", "x", "1/2/2026"), ("f1", "x", "bad"), ("f1", "2", None), ("f2", "3", "3/3/2026"), ("f2", "3", "3/3/2026")]
    fl = _flagged(spark, rows)
    got = [r["failed_columns"] for r in fl.collect()]
    assert got == [[], ["a"], ["a", "b"], ["b_missing"], [], []]
    valid, rejected = split_rejects(fl)
    assert valid.count() + rejected.count() == len(rows)
    assert valid.count() == 3
    counts = {r["file_path"]: tuple(r)[1:] for r in quality_counts(fl).collect()}
    assert counts == {"f1": (4, 1, 3, 75), "f2": (2, 2, 0, 0)}


def test_no_validation_means_nothing_rejected(spark):
    fl = _flagged(spark, [("f", "x", "bad")], validating=False)
    r = fl.first()
    assert r["failed_columns"] == [] and r["a"] is None and r["b"] is None


def test_floored_percentage_gate(spark):
    counts = spark.createDataFrame([("f", 1000, 941, 59, 5), ("g", 0, 0, 0, 0)], "file_path string, total bigint, valid bigint, invalid bigint, error_pct int")
    assert enforce_error_threshold(counts, 5.0).count() == 0
    with pytest.raises(ErrorThresholdExceeded) as exc:
        enforce_error_threshold(counts, 4.0)
    assert exc.value.count == 1 and exc.value.sample == [("f", 5)]
    assert [r["file_path"] for r in exc.value.frame.collect()] == ["f"]
