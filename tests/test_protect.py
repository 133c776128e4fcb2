from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.protect import decrypt, encrypt, row_hash

KEY = "0123456789abcdef0123456789abcdef"  # made up for the test


def test_row_hash_distinguishes_null_empty_and_boundaries(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("null", "x"), ("ab", "c"), ("a", "bc"), ("ab", "c")], "a string, b string")
    h = [r[0] for r in df.select(row_hash([("a", T.StringType()), ("b", T.StringType())])).collect()]
    assert len(set(h[:5])) == 5 and h[3] == h[5] and all(len(x) == 64 for x in h)


def test_row_hash_ignores_decimal_scale(spark):
    df = spark.createDataFrame([(Decimal("1.50"),), (Decimal("1.5"),)], "a decimal(12,2)").select(F.col("a").cast("decimal(12,2)").alias("a"))
    df2 = spark.createDataFrame([(Decimal("1.5"),)], "a decimal(10,1)")
    h1 = df.select(row_hash([("a", T.DecimalType(12, 2))])).first()[0]
    h2 = df2.select(row_hash([("a", T.DecimalType(10, 1))])).first()[0]
    assert h1 == h2


def test_encrypt_round_trip_and_wrong_key(spark):
    df = spark.createDataFrame([("café",), (None,), ("x" * 300,)], "v string")
    enc = df.select(encrypt(F.col("v"), KEY).alias("e"))
    rows = enc.collect()
    assert rows[1][0] is None and "\n" not in rows[2][0]
    back = [r[0] for r in enc.select(decrypt(F.col("e"), KEY)).collect()]
    assert back == ["café", None, "x" * 300]
    wrong = [r[0] for r in enc.select(decrypt(F.col("e"), "f" * 32)).collect()]
    assert wrong == [None, None, None]
