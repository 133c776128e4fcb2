import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.datetimes import parse_date, parse_timestamp, relax_pattern
from sparkintake.functions.types import convert


def test_relax_pattern():
    assert relax_pattern("dd/MM/yyyy HH:mm:ss") == "d/M/yyyy H:mm:ss"
    assert relax_pattern("yyyyMMdd") == "yyyyMMdd"
    assert relax_pattern("yyyy-MM-dd'T'HH:mm:ss XXX") == "yyyy-M-d'T'H:mm:ss XXX"


def _ts(spark, values, pattern):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(parse_timestamp(F.col("v"), pattern)).collect()]


def test_unpadded_day_month_and_invalid_values(spark):
    got = _ts(spark, ["1/12/2015 5:01:57", " 03/10/2026 05:01:57 ", "31/2/2026 01:00:00", "3/10/2026 05:01:57x", "2026-10-03 05:01:57", None], "d/M/yyyy H:mm:ss")
    assert got == [dt.datetime(2015, 12, 1, 5, 1, 57), dt.datetime(2026, 10, 3, 5, 1, 57), None, None, None, None]


def test_fraction_of_any_length_is_truncated_to_micros(spark):
    got = _ts(spark, ["2/11/2026 07:43:55.677", "2/11/2026 07:43:55.084193952", "2/11/2026 07:43:55", "2/11/2026 07:43:55.1234567890"], "d/M/yyyy H:mm:ss.SSSSSS")
    assert got == [
        dt.datetime(2026, 11, 2, 7, 43, 55, 677000),
        dt.datetime(2026, 11, 2, 7, 43, 55, 84193),
        dt.datetime(2026, 11, 2, 7, 43, 55),
        dt.datetime(2026, 11, 2, 7, 43, 55, 123456),
    ]


def test_offset_text_becomes_utc_wall_clock(spark):
    got = _ts(spark, ["2021-07-06T15:39:12 -05:00"], "yyyy-MM-dd'T'HH:mm:ss XXX")
    assert got == [dt.datetime(2021, 7, 6, 20, 39, 12)]


def test_default_dates_are_a_plain_cast(spark):
    df = spark.createDataFrame([("1982-10-25 00:00:00.0",), ("0000-00-00 00:00:00.0",), ("",), (" 2020-01-02 ",)], "v string")
    got = [r[0] for r in df.select(parse_date(F.col("v"), None)).collect()]
    assert got == [dt.date(1982, 10, 25), None, None, dt.date(2020, 1, 2)]


def test_exact_numeric_conversion(spark):
    df = spark.createDataFrame([(v,) for v in ["5", "-0.5", "12.345", "1,234.56", "12345678901.00", "1.230", None]], "v string")
    dec = [r[0] for r in df.select(convert(F.col("v"), T.DecimalType(12, 2))).collect()]
    assert [None if d is None else str(d) for d in dec] == ["5.00", "-0.50", None, None, None, None, None]
    ints = spark.createDataFrame([(v,) for v in ["42", "+7", "1.5", "1000A00006", "99999999999999999999"]], "v string")
    got = [r[0] for r in ints.select(convert(F.col("v"), T.LongType())).collect()]
    assert got == [42, 7, None, None, None]


def test_decimals_without_fraction_take_whole_numbers_only(spark):
    df = spark.createDataFrame([("12.5",), ("0012",), ("1.0000000000000000001",)], "v string")
    assert [r[0] for r in df.select(convert(F.col("v"), T.DecimalType(38, 0)).cast("string")).collect()] == [None, "12", None]


def test_the_session_zone_does_not_shift_times(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _ts(spark, ["8/3/2026 2:30:00"], "d/M/yyyy H:mm:ss") == [dt.datetime(2026, 3, 8, 2, 30)]
        assert _ts(spark, ["2026-11-01T01:30:00 -05:00"], "yyyy-MM-dd'T'HH:mm:ss XXX") == [dt.datetime(2026, 11, 1, 6, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
