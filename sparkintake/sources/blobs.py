"""Records from whole files: rows shaped like Spark's ``binaryFile`` source.

Input rows carry ``path`` and ``content`` (binary), as produced by
``spark.read.format("binaryFile").load(...)``.  Each file is one row, so
these sources scale with the number of files; a single file is bounded by
Spark's 2 GB value limit.

Text decoding and record splitting stay in Spark expressions.  Only
decompression and length-prefixed framing, which Spark has no expression
for, run in Python, batch by batch through Arrow (``mapInPandas``); output
is yielded in bounded batches of records while the file is being unpacked.
"""

from __future__ import annotations

import gzip
import io
import re
import sys
import zipfile
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.functions.text import full_match

RECORDS_SCHEMA = "file_path string, pos bigint, value string"

# Ship this module's batch functions with each task, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List and load files as ``(path, modificationTime, length, content)`` rows."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", "true").load(path)


def select_blobs(blobs: DataFrame, pattern: str) -> DataFrame:
    """Blobs whose full path matches ``pattern``."""
    return blobs.where(full_match(F.col("path"), pattern))


def decode_text(content, encoding: str | None):
    """Decode binary content; ISO-8859-1 maps every byte to one character.

    UTF-8 is read leniently (an invalid byte sequence does not fail the
    file); other charsets go through ``decode``.
    """
    if (encoding or "UTF-8").replace("-", "").upper() == "UTF8":
        return content.cast("string")
    return F.decode(content, encoding)


def text_records(blobs: DataFrame, delimiter: str, encoding: str | None = "UTF-8", number_from: int = 1) -> DataFrame:
    """Split each file's decoded text on a literal delimiter.

    Zero-length pieces (including the one after a final delimiter) are
    dropped and ``pos`` counts the kept records from ``number_from`` per
    file, in file order.  A zero-byte file is an error.
    """
    text = decode_text(F.col("content"), encoding)
    pieces = F.split(text, re.escape(delimiter), -1)
    kept = F.filter(pieces, lambda x: F.length(x) > 0)
    checked = blobs.select(
        F.col("path").alias("file_path"),
        F.when(F.length("content") > 0, kept).otherwise(
            F.raise_error(F.concat(F.lit("empty input file: "), F.col("path")))
        ).alias("_records"),
    )
    return checked.select(
        "file_path",
        F.posexplode("_records").alias("pos", "value"),
    ).select("file_path", (F.col("pos") + number_from).cast("bigint").alias("pos"), "value")


def _lines(stream, encoding: str):
    """The non-empty lines of a binary stream, numbered from 1, decoded as they are asked for."""
    text = io.TextIOWrapper(stream, encoding=encoding, errors="replace", newline="\n")
    return enumerate((line for line in (raw.removesuffix("\n") for raw in text) if line), start=1)


def _frames(rows, columns: list[str], size: int = 10000):
    """Rows in frames of ``size`` at most, so that a large file never stands in memory as records."""
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=columns)


def _gunzip_batches(batches, encoding: str):
    def rows():
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
                    for pos, line in _lines(stream, encoding):
                        yield path, pos, line

    return _frames(rows(), ["file_path", "pos", "value"])


def gzip_lines(blobs: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Gunzip each file, decode and split on ``\\n``; zero-length lines are dropped.

    ``pos`` counts kept lines from 1 per file.
    """
    return blobs.select("path", "content").mapInPandas(
        lambda it: _gunzip_batches(it, encoding), RECORDS_SCHEMA
    )


def _unzip_batches(batches, encoding: str):
    def rows():
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    entry = next((e for e in archive.infolist() if not e.is_dir()), None)
                    if entry is not None:
                        with archive.open(entry) as stream:
                            for pos, line in _lines(stream, encoding):
                                yield path, entry.filename, pos, line

    return _frames(rows(), ["file_path", "entry_name", "pos", "value"])


def zip_lines(blobs: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Lines of the first file entry of each archive, with ``entry_name``.

    A trailing ``\\r`` stays; zero-length lines are dropped and ``pos``
    counts kept lines from 1 per archive.
    """
    return blobs.select("path", "content").mapInPandas(
        lambda it: _unzip_batches(it, encoding),
        "file_path string, entry_name string, pos bigint, value string",
    )


def compressed_lines(blobs: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Lines of ``.gz`` and ``.zip`` files as records ``(file_path, pos, value)``."""
    gz = gzip_lines(blobs.where(F.col("path").endswith(".gz")), encoding)
    zp = zip_lines(blobs.where(F.col("path").endswith(".zip")), encoding).drop("entry_name")
    return gz.unionByName(zp)


def _frame_batches(batches, header_bytes: int):
    for pdf in batches:
        paths, numbers, bodies = [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            data = bytes(content)
            offset, n = 0, 0
            while offset + header_bytes <= len(data):
                length = int.from_bytes(data[offset:offset + 2], "big")
                if length < header_bytes:
                    raise ValueError(f"{path}: bad record length {length} at byte {offset}")
                n += 1
                paths.append(path)
                numbers.append(n)
                bodies.append(data[offset + header_bytes:offset + length])
                offset += length
            if len(paths) >= 10000:
                yield pd.DataFrame({"file_path": paths, "record_no": numbers, "body": bodies})
                paths, numbers, bodies = [], [], []
        if paths:
            yield pd.DataFrame({"file_path": paths, "record_no": numbers, "body": bodies})


def length_prefixed_records(blobs: DataFrame, header_bytes: int = 4) -> DataFrame:
    """Frame variable-length records: a 2-byte big-endian length (descriptor included), then the body.

    Returns ``(file_path, record_no, body binary)`` with ``record_no`` from 1
    per file.
    """
    return blobs.select("path", "content").mapInPandas(
        lambda it: _frame_batches(it, header_bytes),
        "file_path string, record_no bigint, body binary",
    )
