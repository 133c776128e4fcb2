"""Sinks: files, catalog tables, databases, rejects and change-only appends.

All writes keep the input's parallelism; nothing is coalesced to one task.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.protect import row_hash

# Characters a columnar table format refuses in column names.
UNSAFE_NAME_CHARS = r"[ ,;{}()\n\t=]"


def safe_name(name: str) -> str:
    """Replace space , ; { } ( ) newline tab = by ``_``."""
    return re.sub(UNSAFE_NAME_CHARS, "_", name)


def target_path(uri: str, key: str) -> str:
    """``<uri>/<key>`` with one separator."""
    return uri.rstrip("/") + "/" + key.strip("/")


def gathered(df: DataFrame, partition_by: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` dealt by its partition columns, so that each value's rows are in few files.

    Adaptive execution splits values with many rows and merges those with few.
    """
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_by]) if partition_by else df


def write_files(
    df: DataFrame,
    uri: str,
    key: str,
    fmt: str = "orc",
    mode: str = "append",
    options: dict | None = None,
    partition_by: list[str] | tuple[str, ...] = (),
) -> str:
    """Write ``df`` under ``uri/key``; append adds files, overwrite replaces them.

    Returns the written path.
    """
    path = target_path(uri, key)
    writer = gathered(df, partition_by).write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet", mode: str = "append") -> str:
    """Write ``df`` as files in one folder per value of ``column``, few in each."""
    gathered(df, [column]).write.format(fmt).mode(mode).partitionBy(column).save(path)
    return path


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def align_to_table(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Columns of ``df`` in the table's order, matched by name ignoring case."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in table_schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks table column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in table_schema.fields])


def append_table(df: DataFrame, table: str) -> None:
    """Append to an existing catalog table, aligning columns to its order by name."""
    spark = df.sparkSession
    aligned = align_to_table(df, spark.table(table).schema)
    gathered(aligned, partition_columns(spark, table)).write.insertInto(table, overwrite=False)


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    """Partition overwrite mode for one insert; the session's setting is restored after."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace all contents of a catalog table: every old partition goes.

    The insert runs in static partition-overwrite mode, whatever the
    session's setting, so no old partition survives.
    """
    spark = df.sparkSession
    aligned = align_to_table(df, spark.table(table).schema)
    with _overwrite_mode(spark, "static"):
        gathered(aligned, partition_columns(spark, table)).write.insertInto(table, overwrite=True)


REPLACE_PARTITIONS = "replace_partitions"


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite only the partitions that ``df`` has rows for; others stay."""
    spark = df.sparkSession
    aligned = align_to_table(df, spark.table(table).schema)
    with _overwrite_mode(spark, "dynamic"):
        gathered(aligned, partition_columns(spark, table)).write.insertInto(table, overwrite=True)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def save_run(
    df: DataFrame, table: str, name: str, value: str, partition_by: list[str] | tuple[str, ...] = (), fmt: str = "parquet", path: str | None = None
) -> None:
    """Write ``df`` as the rows of one run, whose column ``name`` is ``value``; rows of an earlier attempt at it are replaced.

    The table is created on first use, partitioned by ``name`` and then ``partition_by``.
    An existing table that is not partitioned by ``name`` is appended to, unless it has
    rows of the run already, which is an error.
    """
    spark = df.sparkSession
    df = df.withColumn(name, F.lit(value))
    layout = [name, *[c for c in partition_by if c != name]]
    if not table_exists(spark, table):
        save_table(df, table, partition_by=layout, fmt=fmt, path=path)
        return
    layout = partition_columns(spark, table)
    if layout[:1] != [name]:
        if name in spark.table(table).columns and not spark.table(table).where(F.col(name) == value).isEmpty():
            raise ValueError(f"{table} already has rows with {name} {value!r} and is not partitioned by it")
        append_table(df, table)
        return
    rows = gathered(align_to_table(df, spark.table(table).schema).drop(name), layout[1:])
    quoted = value.replace("\\", "\\\\").replace("'", "\\'")
    run = ", ".join([f"`{name}` = '{quoted}'", *[f"`{c}`" for c in layout[1:]]])
    with _overwrite_mode(spark, "static"):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({run}) SELECT * FROM {{rows}}", rows=rows)


def save_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    partition_by: list[str] | tuple[str, ...] = (),
    fmt: str = "parquet",
    path: str | None = None,
) -> None:
    """Write to a catalog table, creating it on first use.

    An existing table is appended to, fully overwritten (``overwrite``), or
    has only the partitions present in ``df`` replaced
    (``replace_partitions``); a new one is created with ``df``'s schema,
    partitioning and format, at ``path`` when given.
    """
    if mode not in ("append", "overwrite", REPLACE_PARTITIONS):
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    if table_exists(spark, table):
        if mode == "overwrite":
            overwrite_table(df, table)
        elif mode == REPLACE_PARTITIONS:
            replace_partitions(df, table)
        else:
            append_table(df, table)
        return
    writer = gathered(df, partition_by).write.format(fmt).mode("overwrite" if mode == "overwrite" else "append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    """Storage location of a catalog table, or the one that a new table of that name would get."""
    if not table_exists(spark, table):
        database, _, name = table.rpartition(".")
        folder = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        return f"{folder.rstrip('/')}/{name.lower()}"
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"{table} has no location")
    return rows[0]["data_type"]


def write_rejects(rejects: DataFrame, path: str, fmt: str = "parquet", run: str | None = None) -> str:
    """Append rejected rows to ``path`` (``<target>.rejected``) with safe column names.

    With ``run`` (``name=value``) they form that partition of ``path`` and
    replace the rows an earlier attempt at the same run left there.
    A failed write raises; rejects are never silently lost.
    """
    renamed = rejects.toDF(*[safe_name(c) for c in rejects.columns])
    if run:
        renamed.write.format(fmt).mode("overwrite").save(f"{path}/{run}")
    else:
        renamed.write.format(fmt).mode("append").save(path)
    return path


def business_hash(df: DataFrame, columns: list[str], name: str = "_business_hash") -> DataFrame:
    """Add the row hash of ``columns`` (NULL-safe equality of values)."""
    typed = [(c, df.schema[c].dataType) for c in columns]
    return df.withColumn(name, row_hash(typed))


def new_changes(incoming: DataFrame, target: DataFrame, business_columns: list[str], pick: str = "source_file") -> DataFrame:
    """Incoming rows whose business values are absent from ``target``.

    Equality is on all ``business_columns`` with NULL equal to NULL, decided
    through their row hash.  Repeats within ``incoming`` give one row; its
    other columns come from the repeat with the smallest ``pick`` value.  The
    incoming side is reduced before the shuffle, and the target contributes
    only its hashes.
    """
    hashed = business_hash(incoming, business_columns)
    others = [c for c in incoming.columns if c not in business_columns]
    firsts = [F.first(F.col(f"`{c}`")).alias(c) for c in business_columns]
    if pick in others:
        chosen = F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(pick)).alias("_other")
    else:
        chosen = F.first(F.struct(*[F.col(f"`{c}`") for c in others])).alias("_other") if others else None
    aggs = firsts + ([chosen] if chosen is not None else [])
    distinct = hashed.groupBy("_business_hash").agg(*aggs)
    existing = business_hash(target.select(*business_columns), business_columns).select("_business_hash")
    fresh = distinct.join(existing, "_business_hash", "left_anti")
    cols = [F.col(f"`{c}`") for c in business_columns] + ([F.col(f"_other.`{c}`").alias(c) for c in others])
    return fresh.select(*cols).select(*incoming.columns)


def database_schema(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> T.StructType:
    """Schema of a database table, read through JDBC without fetching rows."""
    return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) q", properties=properties or {}).schema


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write ``df`` to a database table, whose columns it takes by name ignoring case, in their types.

    Spark's tasks fill a new table beside it, with types of the database's own choice
    for text.  One statement then moves all rows, or none: text too long for its column,
    or a lost task, leaves the target as it was.  ``overwrite`` removes its old rows in
    the same transaction.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    spark, properties = df.sparkSession, properties or {}
    aligned = align_to_table(df, database_schema(spark, url, table, properties))
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    jvm = spark._jvm
    options = jvm.java.util.Properties()
    for name, value in properties.items():
        options.setProperty(name, str(value))
    # Made first, so that whatever happens later this table can be dropped.
    aligned.limit(0).write.jdbc(url, staging, mode="error", properties=properties)
    connection = jvm.java.sql.DriverManager.getConnection(url, options)
    try:
        aligned.write.jdbc(url, staging, mode="append", properties=properties)
        quote = connection.getMetaData().getIdentifierQuoteString()
        columns = ", ".join(f"{quote}{c}{quote}" for c in aligned.columns)
        connection.setAutoCommit(False)
        if mode == "overwrite":
            connection.createStatement().executeUpdate(f"DELETE FROM {table}")
        connection.createStatement().executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
        connection.commit()
    finally:
        connection.setAutoCommit(False)
        connection.rollback()
        connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
        connection.close()


def write_connector(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Append ``df`` to a table behind a connector, addressed by format name and options.

    The table's columns are read through the connector; those of ``df`` are matched to
    them by name, ignoring case and order, and converted.
    """
    target = df.sparkSession.read.format(fmt).options(**options).load().schema
    align_to_table(df, target).write.format(fmt).options(**options).mode("append").save()
