"""Row hashes and column encryption as Spark expressions.

The row hash is SHA-256 over an unambiguous encoding of the values: each
value is written as ``V<length>:<text>`` and NULL as ``N``, so NULL differs
from empty text and from the text ``null``, and ``ab|c`` differs from
``a|bc``.  Decimals drop trailing zeros so equal amounts hash equally
whatever their scale.

Encryption is AES-GCM (Spark's ``aes_encrypt``) and the ciphertext is stored
as unwrapped base64 text.  GCM output differs on every call; equality checks
on encrypted columns therefore go through decryption or through the row hash,
which is computed on plain values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_text(col: Column, dtype: T.DataType) -> Column:
    """Render a value as text such that equal values give equal text."""
    if isinstance(dtype, T.DecimalType):
        s = col.cast("string")
        # 1.50 and 1.5 are the same amount.
        s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
        return F.regexp_replace(s, r"\.$", "")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    return col.cast("string")


def row_hash(columns: list[tuple[str, T.DataType]], secret: str | None = None) -> Column:
    """Hex SHA-256 of the named columns; equal exactly when the values are equal.

    ``secret`` is mixed in when some of the hashed columns are also
    encrypted, so that the hash cannot be used to confirm guessed values.
    """
    parts = []
    for name, dtype in columns:
        text = canonical_text(F.col(f"`{name}`"), dtype)
        parts.append(F.coalesce(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text), F.lit("N")))
    if secret:
        parts.insert(0, F.lit("K" + secret))
    return F.sha2(F.concat_ws("|", *parts), 256)


def encrypt(col: Column, key: str) -> Column:
    """AES-GCM ciphertext of the value's text, as base64; NULL stays NULL."""
    cipher = F.aes_encrypt(col.cast("string").cast("binary"), F.lit(key), F.lit("GCM"))
    return F.regexp_replace(F.base64(cipher), r"\s", "")


def decrypt(col: Column, key: str, dtype: T.DataType | None = None) -> Column:
    """Inverse of :func:`encrypt`; a wrong key or damaged text gives NULL."""
    plain = F.try_aes_decrypt(F.unbase64(col), F.lit(key), F.lit("GCM")).cast("string")
    if dtype is None or isinstance(dtype, T.StringType):
        return plain
    return plain.try_cast(dtype)
