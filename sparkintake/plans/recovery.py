"""Second chance for quarantined records: their good values are loaded, the bad ones become null."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.protect import decrypt
from sparkintake.operators.validate import FAILED, TypedColumn, flag
from sparkintake.plans.feeds import tag_columns, target_columns
from sparkintake.plans.ingest import protect
from sparkintake.plans.landing import Landing
from sparkintake.plans.loads import LOAD_ID, record_load
from sparkintake.sinks.writers import safe_name, save_run, table_location
from sparkintake.spec import FeedSpec


def quarantined(landing: Landing, spec: FeedSpec, database: str, load_id: str, key: str | None = None) -> DataFrame:
    """``(source_file, pos, *data columns)`` as text: the records that a load set aside."""
    spark = landing.spark
    folder = table_location(spark, f"{database}.{spec.target_table}").rstrip("/") + ".rejected"
    found = spark.read.parquet(folder)
    # Load ids that look like numbers or dates stay text.
    schema = T.StructType([T.StructField(LOAD_ID, T.StringType()) if f.name == LOAD_ID else f for f in found.schema])
    rows = spark.read.schema(schema).parquet(folder).where(F.col(LOAD_ID) == load_id)
    text = {c.flat_name: F.col(f"`{safe_name(c.flat_name)}`") for c in spec.data_columns}
    if key:
        text |= {c: decrypt(text[c], key) for c in spec.encrypt_columns if c in text}
    return rows.select("source_file", "pos", *[v.alias(c) for c, v in text.items()])


def recover_rejects(landing: Landing, spec: FeedSpec, database: str, load_id: str, key: str | None = None) -> DataFrame:
    """Append the records that load ``load_id`` rejected to its target; returns them with ``failed_columns``.

    Fields keep their places, so short records are not realigned.  A value that does not
    convert exactly is null, and ``failed_columns`` names its column; the list is empty
    where only the number of fields was wrong.  Columns taken from header lines are null.

    The rows are a load of their own, ``<load_id>-recovered``.  Recovering the same load
    again replaces them, so every record of the feed is in the target once.
    """
    started, spark = datetime.now(), landing.spark
    texts = quarantined(landing, spec, database, load_id, key).withColumn("file_path", F.col("source_file"))
    typed = [TypedColumn(c.flat_name, F.col(f"`{c.flat_name}`"), c.dtype, c.format) for c in spec.data_columns]
    headers = [TypedColumn(c, F.lit(None).cast("string"), T.StringType()) for c in (spec.header_columns if spec.header_pattern else ())]
    rows = flag(texts, typed + tag_columns(spec, texts) + headers, keep=["source_file", "pos"])

    table, recovery = f"{database}.{spec.target_table}", f"{load_id}-recovered"
    save_run(protect(rows, spec, target_columns(spec), key), table, LOAD_ID, recovery, spec.partition_columns)
    totals = rows.agg(F.count("*").alias("rows"), F.countDistinct("source_file").alias("files")).first()
    record_load(spark, database, (spec.dataset, spec.target_table, recovery, "recovered", totals["files"], totals["rows"], 0, started, datetime.now()))
    return rows.select(*target_columns(spec), FAILED)
