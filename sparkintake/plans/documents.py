"""Jobs and loads for nested documents, columnar snapshots and mainframe records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.ebcdic import decode_field
from sparkintake.functions.protect import row_hash
from sparkintake.operators.nested import explode_arrays, flatten_nested, flatten_structs
from sparkintake.plans.feeds import prepare_nested
from sparkintake.plans.jobs import latest_path
from sparkintake.plans.landing import Landing
from sparkintake.plans.loads import LOAD_ID, new_load_id, recorded_load, written_rows
from sparkintake.sinks.writers import save_table
from sparkintake.sources.blobs import length_prefixed_records, select_blobs
from sparkintake.sources.structured import (
    CORRUPT,
    check_source_columns,
    declared_fields,
    infer_json_schema,
    infer_xml_schema,
    parse_json_records,
    parse_xml_elements,
    with_target_types,
    xml_elements,
)

NESTED_SEP = "_"


# --- member documents ---------------------------------------------------------------


def member_json_records(landing: Landing, dataset: str = "members_json") -> DataFrame:
    spec = landing.feed(dataset)
    recs = landing.source(spec).select("file_path", "pos", "value")
    return recs.where(F.col("file_path").rlike(f"^(?:{spec.file_pattern})$"))


def read_member_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Member JSON Lines parsed with the inferred union schema; keys lower-cased; malformed lines kept aside."""
    return parse_json_records(member_json_records(Landing(spark, landing_dir)))


def read_member_json_modes(spark: SparkSession, landing_dir: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Member JSON read in ``PERMISSIVE``, ``DROPMALFORMED`` or ``FAILFAST`` mode."""
    df = parse_json_records(member_json_records(Landing(spark, landing_dir)), mode=mode)
    return df.select("file_path", "pos", "_id", CORRUPT)


def read_member_json_with_target(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Member JSON with every top-level target field in the target's type; other keys as inferred.

    Malformed lines are dropped.
    """
    landing = Landing(spark, landing_dir)
    recs = member_json_records(landing)
    parsed = parse_json_records(recs, mode="DROPMALFORMED").drop(CORRUPT)
    spec = landing.feed("members_json")
    nested_parents = {c.name.split(".")[0] for c in spec.data_columns if "." in c.name}
    targets = [
        (c.name, c.dtype)
        for c in spec.data_columns
        if "." not in c.name and c.name not in nested_parents and not isinstance(
            parsed.schema[c.name].dataType if c.name in parsed.columns else T.StringType(), T.ArrayType
        )
    ]
    return with_target_types(parsed, targets, ["file_path", "pos"])


def member_xml_elements(landing: Landing, dataset: str = "members_xml") -> DataFrame:
    spec = landing.feed(dataset)
    blobs = select_blobs(landing.source(spec), spec.file_pattern)
    return xml_elements(blobs, "item", spec.encoding or "UTF-8")


def read_member_xml(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per ``<item>`` of the member XML files (no root element), with inferred types."""
    parsed = parse_xml_elements(member_xml_elements(Landing(spark, landing_dir)))
    return parsed.withColumn("pos", F.col("pos").cast("bigint")).withColumnRenamed("pos", "item_no")


def flat_members(landing: Landing, dataset: str) -> DataFrame:
    """Documents of a JSON or XML member feed, flattened; fields the target does not declare are not read."""
    spec = landing.feed(dataset)
    names = [n for c in spec.data_columns for n in (c.name, c.flat_name, c.source_name) if n]
    if spec.reader_format == "xml":
        elements = member_xml_elements(landing, dataset)
        parsed = parse_xml_elements(elements, declared_fields(infer_xml_schema(elements), names), as_text=True)
    else:
        records = member_json_records(landing, dataset)
        parsed = parse_json_records(records, declared_fields(infer_json_schema(records), names), as_text=True)
    return flatten_nested(parsed, NESTED_SEP)


def _member_load(spark, landing_dir, database, key, dataset):
    landing = Landing(spark, landing_dir)
    spec = landing.feed(dataset)
    flagged = prepare_nested(flat_members(landing, dataset), spec)
    load_id = new_load_id()
    columns = [c.flat_name for c in spec.data_columns] + ["source_file"]
    raw = [F.get(F.col("raw_fields"), i).alias(c.flat_name) for i, c in enumerate(spec.data_columns)]
    table = f"{database}.{spec.target_table}"
    result = recorded_load(
        flagged, spec, database, columns, raw, load_id,
        key=key, audit={LOAD_ID: F.lit(load_id)}, files=landing.files(spec), run=f"{LOAD_ID}={load_id}",
    )
    return written_rows(spark, table, load_id, columns), result


def ingest_member_json(spark: SparkSession, landing_dir: str, database: str, key: str) -> DataFrame:
    """Load member JSON: keys matched ignoring case, structs flattened, arrays exploded, validated, contacts encrypted."""
    return _member_load(spark, landing_dir, database, key, "members_json")[0]


def ingest_member_xml(spark: SparkSession, landing_dir: str, database: str, key: str) -> DataFrame:
    """Load member XML items into the same flat member target as the JSON feed."""
    return _member_load(spark, landing_dir, database, key, "members_xml")[0]


# --- snapshots ----------------------------------------------------------------------


def snapshot_rows(landing: Landing) -> DataFrame:
    return landing.table("member_snapshots")


def read_member_snapshots(spark: SparkSession, landing_dir: str, target: T.StructType | None = None) -> DataFrame:
    """All snapshot rows as one dataset; a column the target lacks fails the read."""
    df = snapshot_rows(Landing(spark, landing_dir))
    check_source_columns(df.columns, (target or df.schema).fieldNames(), "snapshot source")
    return df


def flatten_member_structs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Snapshot rows with every struct replaced by its leaves (``contact_address_zip``)."""
    return flatten_structs(snapshot_rows(Landing(spark, landing_dir)), NESTED_SEP)


def explode_member_arrays(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Snapshot members with tags and friends exploded; NULL or empty keeps a row."""
    df = snapshot_rows(Landing(spark, landing_dir)).select("snapshot_path", "member_id", "tags", "friends")
    return explode_arrays(df).withColumnRenamed("friends", "friend")


def flatten_member_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Snapshot rows flattened and exploded until every column is atomic."""
    return flatten_nested(snapshot_rows(Landing(spark, landing_dir)), NESTED_SEP)


def latest_snapshot_members(landing: Landing) -> DataFrame:
    spec = landing.feed("members_snapshot")
    rows = snapshot_rows(landing)
    rows = rows.where(F.col("snapshot_path").rlike(f"^(?:{spec.file_pattern})$"))
    return latest_path(rows, "snapshot_path", strip_file_name=True)


def ingest_member_snapshot(spark: SparkSession, landing_dir: str, database: str, target: T.StructType | None = None) -> DataFrame:
    """Load the latest snapshot flattened, tagged with its date; overwrites the target."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed("members_snapshot")
    latest = latest_snapshot_members(landing)
    check_source_columns(latest.columns, (target or snapshot_rows(landing).schema).fieldNames(), "snapshot source")
    date_col = spec.tag_columns[0] if spec.tag_columns else "snapshot_date"
    tagged = latest.withColumn(
        date_col, F.to_date(F.regexp_extract("snapshot_path", spec.tag_pattern, 1), "yyyy-MM-dd")
    ).drop("snapshot_path")
    flat = flatten_nested(tagged, NESTED_SEP)
    flat = flat.select(date_col, *[c for c in flat.columns if c != date_col])
    table = f"{database}.{spec.target_table}"
    save_table(flat, table, mode="overwrite")
    return spark.table(table)


def snapshot_member_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Members new or changed in the latest snapshot against the one before, by row hash.

    The two greatest snapshot folders are found by a small distinct
    aggregate; each member row is reduced to a hash, so the comparison join
    moves only ids and hashes.
    """
    landing = Landing(spark, landing_dir)
    rows = snapshot_rows(landing).withColumn("_folder", F.regexp_replace("snapshot_path", "/[^/]*$", ""))
    folders = rows.select("_folder").distinct().orderBy(F.desc("_folder")).limit(2)
    ranked = folders.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("_folder"))))
    compared = [c for c in rows.columns if c not in ("snapshot_path", "_folder")]
    hashed = rows.join(F.broadcast(ranked), "_folder").withColumn(
        "_hash", row_hash([(c, rows.schema[c].dataType) for c in compared])
    )
    latest = hashed.where(F.col("_rank") == 1).select("member_id", "member_index", "_hash").dropDuplicates(["member_id", "_hash"])
    before = hashed.where(F.col("_rank") == 2).select("member_id", F.col("_hash").alias("_prev")).dropDuplicates()
    joined = latest.join(before, "member_id", "left")
    summary = joined.groupBy("member_id", "member_index", "_hash").agg(
        F.count("_prev").alias("_seen"), F.count_if(F.col("_prev") == F.col("_hash")).alias("_same")
    )
    changes = summary.where(F.col("_same") == 0).select(
        "member_id", "member_index", F.when(F.col("_seen") == 0, F.lit("new")).otherwise(F.lit("changed")).alias("change")
    )
    return changes.dropDuplicates(["member_id"])


# --- mainframe records ----------------------------------------------------------------


def company_records(landing: Landing) -> DataFrame:
    spec = landing.feed("companies")
    blobs = select_blobs(landing.source(spec), spec.file_pattern)
    return length_prefixed_records(blobs)


def decode_companies(landing: Landing) -> DataFrame:
    """Every declared company field decoded from every record, overlays included."""
    spec = landing.feed("companies")
    code_page = spec.encoding or "cp037"
    recs = company_records(landing)
    return recs.select(
        "file_path",
        "record_no",
        *[decode_field(F.col("body"), c.format, code_page).cast(c.dtype).alias(c.flat_name) for c in spec.data_columns],
    )


def read_ebcdic_companies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Length-prefixed EBCDIC company records framed and decoded, one row per record."""
    return decode_companies(Landing(spark, landing_dir))


def ingest_company_mainframe(spark: SparkSession, landing_dir: str, database: str) -> DataFrame:
    """Load decoded company records into the flat target (appended)."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed("companies")
    decoded = decode_companies(landing).withColumnRenamed("file_path", "source_file").drop("record_no")
    load_id = new_load_id()
    table = f"{database}.{spec.target_table}"
    save_table(decoded.withColumn(LOAD_ID, F.lit(load_id)), table, mode=spec.write_mode)
    return written_rows(spark, table, load_id, [c.flat_name for c in spec.data_columns] + ["source_file"])


# --- any feed by its specification ------------------------------------------------------


def run_feed(spark: SparkSession, landing_dir: str, dataset: str, database: str, key: str | None = None) -> tuple[str, int, int]:
    """Run one dataset's whole load from its recorded options and columns.

    Returns ``(target_table, rows_written, rows_rejected)``.  An unknown
    dataset is an error.
    """
    from sparkintake.plans.loads import load_feed

    landing = Landing(spark, landing_dir)
    spec = landing.feed(dataset)
    fmt = spec.reader_format
    if fmt in ("json", "xml"):
        _, result = _member_load(spark, landing_dir, database, key, dataset)
        return spec.target_table, result.rows_written, result.rows_rejected
    if fmt == "parquet":
        written = ingest_member_snapshot(spark, landing_dir, database)
        return spec.target_table, written.count(), 0
    if fmt == "ebcdic":
        written = ingest_company_mainframe(spark, landing_dir, database)
        return spec.target_table, written.count(), 0
    result, _ = load_feed(landing, spec, database, key)
    return spec.target_table, result.rows_written, result.rows_rejected


def run_all_feeds(spark: SparkSession, landing_dir: str, database: str, key: str | None = None) -> DataFrame:
    """Run every dataset of the specification table; one summary row per dataset."""
    landing = Landing(spark, landing_dir)
    rows = [(name, *run_feed(spark, landing_dir, name, database, key)) for name in sorted(landing.feeds)]
    return spark.createDataFrame(rows, "dataset string, target_table string, rows_written bigint, rows_rejected bigint")
