"""Moving encrypted columns of a stored table from one key to another."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.functions.protect import decrypt, encrypt
from sparkintake.sinks.shared import shared_folder
from sparkintake.sinks.writers import partition_columns, table_location


def opens(columns: list[str], key: str) -> Column:
    """Whether ``key`` recovers a value from any of a row's encrypted ``columns``."""
    return F.coalesce(*[decrypt(F.col(f"`{c}`"), key) for c in columns]).isNotNull()


def rotate_key(spark: SparkSession, table: str, columns: list[str], old: str, new: str) -> DataFrame:
    """Replace the ciphertext in ``columns`` of ``table`` by one under the key ``new``; returns the table.

    NULL stays NULL, and other columns stay as they are.  That includes a row hash that
    was made with the old key.  A ciphertext that ``old`` does not open fails the job and
    leaves the table as it was.

    The new version is written to the shared folder first, and the catalog pointed to it.
    Only then are the files at the table's own location replaced, and the catalog pointed
    back.  So wherever the job is stopped, one key opens the whole table.  Values are
    decrypted and encrypted within one expression, and no plain text is written.

    Partitions have locations of their own, which no single step can move, so a
    partitioned table is refused.
    """
    if partition_columns(spark, table):
        raise ValueError(f"{table} is partitioned; its key cannot be changed in one step")
    rows, home = spark.table(table), table_location(spark, table)
    provider = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Provider'").first()["data_type"]

    def renewed(column: str) -> Column:
        cipher = F.col(f"`{column}`")
        plain = F.coalesce(decrypt(cipher, old), F.raise_error(F.lit(f"{table}: a value of {column} does not open under the old key")).cast("string"))
        return F.when(cipher.isNotNull(), encrypt(plain, new)).alias(column)

    interim = f"{shared_folder(spark)}/rekeyed-{uuid.uuid4().hex}"
    rows.select(*[renewed(c) if c in columns else F.col(f"`{c}`") for c in rows.columns]).write.format(provider).save(interim)
    _point(spark, table, interim)
    spark.read.schema(rows.schema).format(provider).load(interim).write.format(provider).mode("overwrite").save(home)
    _point(spark, table, home)
    return spark.table(table)


def _point(spark: SparkSession, table: str, folder: str) -> None:
    quoted = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
