"""Draft schemas of delimited feeds, from the values that their files hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.datetimes import parse_date
from sparkintake.functions.text import normalize_field
from sparkintake.functions.types import convert
from sparkintake.operators.records import SPLIT, apply_edges, cleanse_records, drop_empty, file_edges, match_files, split_fields
from sparkintake.plans.landing import Landing
from sparkintake.sinks.shared import keep
from sparkintake.spec import FeedSpec

# Date patterns in the order in which they are tried, with the shape of their text.
DATES = {"d/M/yyyy": r"\d{1,2}/\d{1,2}/\d{4}", "M/d/yyyy": r"\d{1,2}/\d{1,2}/\d{4}", "yyyy-MM-dd": r"\d{4}-\d{1,2}-\d{1,2}"}
TIME = r"([01]?\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
DIGITS = 38
UNFIT_PCT = 10


def _fields(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """``(position, text)`` of every field of ``records``, normalised."""
    split = split_fields(cleanse_records(records, spec.cleanse_regex), spec.field_delimiter or ",")
    return split.select(F.posexplode(SPLIT).alias("i", "field")).select((F.col("i") + 1).alias("position"), normalize_field(F.col("field")).alias("text"))


def _fits(count: Column) -> Column:
    """Whether so many fitting values leave at most ``UNFIT_PCT`` whole percent of unfit ones."""
    return 100 * (F.col("filled") - count) < (UNFIT_PCT + 1) * F.col("filled")


def describe_fields(fields: DataFrame) -> DataFrame:
    """Type and size of the ``text`` at each ``position``: ``position, filled, max_length, data_type, format``.

    The type is the first of bigint, decimal, date, timestamp that all but a tenth of the
    values have, else string.  A decimal has the least scale that does.  ``format`` is the
    pattern of dates.  A position without values is a string.

    Values are counted by their number of digits, so few rows are left to shuffle however
    long the feed is.
    """
    text = F.col("text")
    number = text.rlike(r"^[+-]?\d+(\.\d+)?$")
    whole, scale = F.length(F.regexp_extract("text", r"^[+-]?0*(\d*)", 1)), F.length(F.regexp_extract("text", r"\.(\d+)$", 1))
    tests = {"bigint": convert(text, T.LongType()).isNotNull()}
    for i, (pattern, shape) in enumerate(DATES.items()):
        day = F.when(text.rlike(f"^{shape}( {TIME})?$"), parse_date(F.substring_index("text", " ", 1), pattern)).isNotNull()
        tests |= {f"date{i}": day & ~text.contains(" "), f"timestamp{i}": day & text.contains(" ")}
    counted = fields.groupBy(
        "position", F.when(number, F.least(whole, F.lit(DIGITS + 1))).alias("whole"), F.when(number, F.least(scale, F.lit(DIGITS + 1))).alias("scale")
    ).agg(F.count("text").alias("filled"), F.max(F.length("text")).alias("max_length"), *[F.count_if(test).alias(name) for name, test in tests.items()])

    digits = F.collect_list(F.when(F.col("scale").isNotNull(), F.struct("whole", "scale", F.col("filled").alias("n"))))
    columns = counted.groupBy("position").agg(
        F.sum("filled").alias("filled"), F.max("max_length").alias("max_length"), digits.alias("digits"), *[F.sum(name).alias(name) for name in tests]
    )

    def as_decimal(s: Column) -> Column:
        held = F.filter("digits", lambda d: (d["scale"] <= s) & (d["whole"] <= DIGITS - s))
        return _fits(F.aggregate(held, F.lit(0).cast("long"), lambda total, d: total + d["n"]))

    least = F.get(F.filter(F.sequence(F.lit(0), F.lit(DIGITS)), as_decimal), 0)
    choices = [(F.col("filled") == 0, F.lit("string"), None), (_fits(F.col("bigint")), F.lit("bigint"), None)]
    choices += [(F.col("least").isNotNull(), F.concat(F.lit(f"decimal({DIGITS},"), "least", F.lit(")")), None)]
    choices += [(_fits(F.col(f"{kind}{i}")), F.lit(kind), pattern) for kind in ("date", "timestamp") for i, pattern in enumerate(DATES)]
    chosen = reduce(
        lambda rest, c: F.when(c[0], F.struct(c[1].alias("data_type"), F.lit(c[2]).cast("string").alias("format"))).otherwise(rest),
        reversed(choices), F.struct(F.lit("string").alias("data_type"), F.lit(None).cast("string").alias("format")),
    )
    return columns.withColumn("least", least).select("position", "filled", "max_length", chosen.alias("type")).select("position", "filled", "max_length", "type.*")


def draft_schema(landing: Landing, spec: FeedSpec) -> DataFrame:
    """``position, column_name, filled, max_length, data_type, format`` of a delimited feed's fields.

    One row for each position that a record has.  Names come from the last header record
    of each file, in lower case; if files differ, the least one counts.  See
    :func:`describe_fields` for the types.
    """
    records = drop_empty(match_files(landing.source(spec).select("file_path", "pos", "value"), spec.file_pattern))
    edges = file_edges(records, spec.header_lines, spec.footer_lines, with_header_text=True)
    if edges is None or not spec.header_lines:
        return describe_fields(_fields(apply_edges(records, edges), spec)).withColumn("column_name", F.lit(None).cast("string"))
    edges = keep(edges, "file-edges")
    headers = edges.select(F.element_at("header_lines", -1).alias("value")).where("value is not null")
    names = _fields(headers, spec).groupBy("position").agg(F.min(F.lower("text")).alias("column_name"))
    return describe_fields(_fields(apply_edges(records, edges.drop("header_lines")), spec)).join(names, "position", "left")


def draft_feed_schema(spark: SparkSession, landing_dir: str, datasets: tuple[str, ...] = ("txn", "multi")) -> DataFrame:
    """Draft schemas of the delimited feeds ``datasets``, a row per field."""
    landing = Landing(spark, landing_dir)
    drafts = [
        draft_schema(landing, landing.feed(name)).select(F.lit(name).alias("dataset"), "position", "column_name", "filled", "max_length", "data_type", "format")
        for name in datasets
    ]
    return reduce(DataFrame.unionByName, drafts)
