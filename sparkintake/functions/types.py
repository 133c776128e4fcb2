"""Exact conversion of text to target types.

``convert`` returns the typed value when the text converts *exactly* and NULL
otherwise, so one expression both converts and validates: a value fails when
its text is not NULL and its conversion is.  The checks do not depend on the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.datetimes import parse_temporal

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_FLOATING = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|inf)$"


def parse_type(ddl: str | T.DataType) -> T.DataType:
    """A Spark SQL type name (``bigint``, ``decimal(12,2)``) as a ``DataType``."""
    if isinstance(ddl, T.DataType):
        return ddl
    return T.DataType.fromDDL(ddl)


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def convert(text: Column, dtype: T.DataType, pattern: str | None = None) -> Column:
    """Convert text to ``dtype``; NULL when it does not convert exactly.

    * integral types: an optionally signed whole number within range;
    * decimals: a plain decimal with no more digits on either side than the type has;
    * float and double: any numeric literal;
    * dates and timestamps: by ``pattern`` (or a plain cast without one);
    * boolean: Spark's boolean literals;
    * strings: unchanged.
    """
    if isinstance(dtype, T.StringType):
        return text
    if is_temporal(dtype):
        return parse_temporal(text, dtype, pattern)
    if isinstance(dtype, _INTEGRAL):
        return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        fits = rf"^[+-]?0*[0-9]{{0,{dtype.precision - dtype.scale}}}(\.[0-9]{{0,{dtype.scale}}})?$"
        return F.when(text.rlike(_PLAIN_DECIMAL) & text.rlike(fits), text.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(_FLOATING), text.try_cast(dtype))
    return text.try_cast(dtype)


def failed(text: Column, converted: Column) -> Column:
    """A value fails when its text is present and its conversion is not."""
    return text.isNotNull() & converted.isNull()
