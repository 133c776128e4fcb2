"""Jobs over a landing zone: each takes ``(spark, landing_dir)`` and returns a DataFrame.

These are the entry points a data team schedules or inspects: record-level
views of the raw feeds (stripped, split, parsed, validated), quality
reports, and the gate decision.  They only read; loads that write live in
:mod:`sparkintake.plans.loads`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkintake.functions.datetimes import parse_date
from sparkintake.functions.types import convert, failed
from sparkintake.operators.records import (
    apply_edges,
    cleanse_records,
    drop_empty,
    file_edges,
    match_files,
    select_record_type,
    field_at,
    slice_fixed_width,
    split_delimited,
    split_fields,
    strip_header_footer,
)
from sparkintake.operators.tags import header_values
from sparkintake.operators.validate import FAILED, quality_counts as file_quality_counts, threshold_breaches
from sparkintake.plans.feeds import prepare_delimited, raw_fields, strip_records
from sparkintake.plans.landing import Landing
from sparkintake.functions.text import parse_layout
from sparkintake.sources.blobs import gzip_lines, select_blobs, text_records, zip_lines

TXN = "txn"
LEDGER = "ledger"
MULTI = "multi"
POLICIES = "policies"


def _records(landing: Landing, dataset: str) -> DataFrame:
    spec = landing.feed(dataset)
    return match_files(landing.source(spec).select("file_path", "pos", "value"), spec.file_pattern)


# --- record filters ---------------------------------------------------------------


def strip_header(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drop each file's first ``header_lines`` records (per its dataset), after removing empty ones."""
    landing = Landing(spark, landing_dir)
    recs = drop_empty(landing.table("landed_lines").select("file_path", "pos", "value"))
    n, top = landing.per_file_option(F.col("file_path"), "landed_lines", "header_lines")
    return strip_header_footer(recs, header=n, max_header=top).select("file_path", "pos", "value")


def strip_footer(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Drop each file's last ``footer_lines`` records (per its dataset), after removing empty ones."""
    landing = Landing(spark, landing_dir)
    recs = drop_empty(landing.table("landed_lines").select("file_path", "pos", "value"))
    n, top = landing.per_file_option(F.col("file_path"), "landed_lines", "footer_lines")
    return strip_header_footer(recs, footer=n, max_footer=top).select("file_path", "pos", "value")


def cleanse_txn_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Txn records with every match of the feed's cleansing regex deleted; empty results stay."""
    landing = Landing(spark, landing_dir)
    return cleanse_records(_records(landing, TXN), landing.feed(TXN).cleanse_regex)


def select_multi_record_type(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Multi-layout records of the feed's record type, each replaced by its first match."""
    landing = Landing(spark, landing_dir)
    return select_record_type(drop_empty(_records(landing, MULTI)), landing.feed(MULTI).record_format)


def normalize_txn_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every non-empty txn record split on the delimiter, fields normalised."""
    landing = Landing(spark, landing_dir)
    split = split_delimited(drop_empty(_records(landing, TXN)), landing.feed(TXN).field_delimiter)
    return split.select("file_path", "pos", "fields")


def read_delimited_txn(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every non-empty txn record split on the delimiter: raw field count and normalised fields."""
    landing = Landing(spark, landing_dir)
    split = split_delimited(drop_empty(_records(landing, TXN)), landing.feed(TXN).field_delimiter)
    return split.select("file_path", "pos", "field_count", "fields")


def read_fixed_width_ledger(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every non-empty ledger record sliced by the layout, header and footer lines included."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(LEDGER)
    sliced = slice_fixed_width(drop_empty(_records(landing, LEDGER)), parse_layout(spec.record_layout))
    return sliced.select("file_path", "pos", "fields")


def tag_txn_from_filename(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feed date and hour captured from each txn file's path, on every record."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(TXN)
    recs = _records(landing, TXN)
    date_fmt = spec.column("feed_date").format
    raw = F.regexp_extract("file_path", spec.tag_pattern, 1)
    hour = F.regexp_extract("file_path", spec.tag_pattern, 2)
    ok = F.col("file_path").rlike(spec.tag_pattern)
    err = F.raise_error(F.concat(F.lit("tag pattern does not match "), F.col("file_path")))
    return recs.select(
        "file_path",
        "pos",
        F.when(ok, parse_date(raw, date_fmt)).otherwise(err.cast("date")).alias(spec.tag_columns[0]),
        F.when(ok, convert(hour, T.IntegerType())).otherwise(err.cast("int")).alias(spec.tag_columns[1]),
    )


def tag_ledger_from_header(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each ledger record after the header carries the value captured from its file's header lines."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(LEDGER)
    recs = drop_empty(_records(landing, LEDGER))
    edges = file_edges(recs, header=spec.header_lines, with_header_text=True)
    edges = edges.select("file_path", "head_cut", *header_values(F.col("header_lines"), spec.header_pattern, spec.header_columns))
    return apply_edges(recs, edges).select("file_path", "pos", *spec.header_columns)


# --- parsing and validation -------------------------------------------------------


def _stripped_fields(landing: Landing, dataset: str) -> DataFrame:
    """Stripped, cleansed records with their raw split (see :func:`field_at`)."""
    spec = landing.feed(dataset)
    recs = strip_records(landing.source(spec), spec)
    recs = select_record_type(recs, spec.record_format)
    recs = cleanse_records(recs, spec.cleanse_regex)
    return split_fields(recs, spec.field_delimiter)


def parse_txn_datetimes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Txn date and timestamp text parsed with the columns' patterns; failures are NULL."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(TXN)
    ts, vd = spec.column("txn_ts"), spec.column("value_date")
    fields = _stripped_fields(landing, TXN)
    return fields.select(
        "file_path",
        "pos",
        convert(field_at(0), ts.dtype, ts.format).alias("txn_ts"),
        convert(field_at(1), vd.dtype, vd.format).alias("value_date"),
    )


def parse_multi_fractional_timestamps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Multi-layout timestamps with fractions of any length, truncated to microseconds."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(MULTI).with_options(record_format=None)
    col = spec.column("src_timestamp")
    fields = split_fields(strip_records(landing.source(spec), spec), spec.field_delimiter)
    return fields.select("file_path", "pos", convert(field_at(1), col.dtype, col.format).alias("src_timestamp"))


def policy_records(landing: Landing) -> DataFrame:
    """Records of the control-character policy files, fields split and normalised."""
    spec = landing.feed(POLICIES)
    blobs = select_blobs(landing.source(spec), spec.file_pattern)
    recs = text_records(blobs, spec.record_delimiter, spec.encoding)
    return split_delimited(recs, spec.field_delimiter)


def parse_policy_default_dates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Policy date fields converted by a plain cast of their trimmed text (no pattern)."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(POLICIES)
    recs = policy_records(landing)
    dates = [(i, c.flat_name) for i, c in enumerate(spec.data_columns) if isinstance(c.dtype, T.DateType)]
    return recs.select(
        "file_path",
        F.col("pos").alias("record_no"),
        *[convert(F.get("fields", i), T.DateType(), None).alias(name) for i, name in dates],
    )


def _flag_subset(landing: Landing, names: list[str]) -> DataFrame:
    spec = landing.feed(TXN)
    fields = _stripped_fields(landing, TXN)
    idx = {c.flat_name: i for i, c in enumerate(spec.data_columns)}
    reasons = []
    for name in names:
        c = spec.column(name)
        raw = field_at(idx[name])
        reasons.append(F.when(failed(raw, convert(raw, c.dtype, c.format)), F.lit(name)))
    bad = F.filter(F.array(*reasons), lambda x: x.isNotNull())
    return fields.select("file_path", "pos", bad.alias("bad_columns")).select(
        "file_path", "pos", (F.size("bad_columns") == 0).alias("valid"), "bad_columns"
    )


def validate_txn_datetimes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per txn record: date and timestamp columns whose present text does not parse."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(TXN)
    temporal = [c.flat_name for c in spec.data_columns if isinstance(c.dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    return _flag_subset(landing, temporal)


def validate_txn_types(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per txn record: numeric columns whose present text does not convert exactly."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(TXN)
    numeric = [c.flat_name for c in spec.data_columns if isinstance(c.dtype, T.NumericType)]
    return _flag_subset(landing, numeric)


def prepare_txn(landing: Landing) -> DataFrame:
    spec = landing.feed(TXN)
    return prepare_delimited(landing.source(spec), spec)


def txn_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected txn records: raw normalised fields and failing checks, duplicates kept."""
    flagged = prepare_txn(Landing(spark, landing_dir))
    return flagged.where(F.size(FAILED) > 0).select(
        F.col("source_file").alias("file_path"), "pos", raw_fields(flagged).alias("raw_fields"), FAILED
    )


def txn_frames(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every stripped txn record with ``is_valid``: typed values if valid, raw text and reasons if not."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(TXN)
    flagged = prepare_txn(landing)
    ok = F.size(FAILED) == 0
    typed = [c.flat_name for c in spec.data_columns] + list(spec.tag_columns)
    return flagged.select(
        *[F.when(ok, F.col(c)).alias(c) for c in typed],
        "source_file",
        ok.alias("is_valid"),
        F.when(~ok, raw_fields(flagged)).alias("raw_fields"),
        F.when(~ok, F.col(FAILED)).alias(FAILED),
    )


def _txn_counts(landing: Landing) -> DataFrame:
    return file_quality_counts(prepare_txn(landing), files=landing.files(landing.feed(TXN)))


def txn_quality_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per txn file: total, valid and invalid records, and the floored error percentage."""
    return _txn_counts(Landing(spark, landing_dir))


def txn_threshold_breaches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Txn files whose floored error percentage exceeds the feed's threshold (empty: may load)."""
    landing = Landing(spark, landing_dir)
    counts = _txn_counts(landing)
    return threshold_breaches(counts, landing.feed(TXN).error_threshold_pct)


def txn_gate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per delivered txn file: records, rejects, floored error percentage and whether it passes."""
    landing = Landing(spark, landing_dir)
    threshold = landing.feed(TXN).error_threshold_pct
    counts = _txn_counts(landing)
    return counts.select(
        F.col("file_path").alias("source_file"),
        "total",
        F.col("invalid").alias("rejected"),
        "error_pct",
        (F.col("error_pct") <= F.lit(threshold)).alias("passed"),
    )


def txn_reject_reasons(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected txn records and files per failing check."""
    flagged = prepare_txn(Landing(spark, landing_dir))
    reasons = flagged.where(F.size(FAILED) > 0).select("source_file", F.explode(FAILED).alias("column_name"))
    return reasons.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("source_file").alias("files")
    )


# --- source selection -------------------------------------------------------------


def txn_matching_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records of the files whose whole path matches the txn pattern, unchanged."""
    return _records(Landing(spark, landing_dir), TXN)


def txn_all_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every record of every uncompressed txn delivery in the manifest, with its landing time."""
    landing = Landing(spark, landing_dir)
    manifest = landing.table("landed_files").where(
        (F.col("dataset") == TXN) & (F.col("compression") == "none")
    ).select("file_path", "landed_at")
    recs = landing.table("landed_lines").select("file_path", "pos", "value")
    return recs.join(manifest, "file_path", "inner")


def latest_path(df: DataFrame, path_col: str, strip_file_name: bool = False) -> DataFrame:
    """Rows whose path (or folder, with ``strip_file_name``) is the greatest by string order.

    The greatest value is found by an aggregate and applied as a filter, so
    no rows are moved to one task.
    """
    key = F.regexp_replace(F.col(path_col), "/[^/]*$", "") if strip_file_name else F.col(path_col)
    keyed = df.withColumn("_key", key)
    top = keyed.agg(F.max("_key").alias("_top"))
    return keyed.join(F.broadcast(top), F.col("_key") == F.col("_top")).drop("_key", "_top")


def latest_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records of the greatest ledger file path, and member rows of the greatest snapshot folder."""
    landing = Landing(spark, landing_dir)
    ledger = latest_path(_records(landing, LEDGER), "file_path").select(
        F.lit("ledger").alias("source"), "file_path", "pos", F.lit(None).cast("string").alias("member_id")
    )
    snaps = latest_path(landing.table("member_snapshots"), "snapshot_path", strip_file_name=True).select(
        F.lit("members").alias("source"),
        F.col("snapshot_path").alias("file_path"),
        F.lit(None).cast("bigint").alias("pos"),
        "member_id",
    )
    return ledger.unionByName(snaps)


# --- whole-file sources -------------------------------------------------------------


def read_policy_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Policy files split into records on the literal record delimiter, empty records dropped."""
    landing = Landing(spark, landing_dir)
    spec = landing.feed(POLICIES)
    blobs = select_blobs(landing.source(spec), spec.file_pattern)
    recs = text_records(blobs, spec.record_delimiter, spec.encoding)
    return recs.select("file_path", F.col("pos").alias("record_no"), "value")


def read_policy_latin1(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Policy records decoded as ISO-8859-1 and split into positional fields, padded to the column count."""
    landing = Landing(spark, landing_dir)
    n = len(landing.feed(POLICIES).data_columns)
    recs = policy_records(landing)
    padded = F.when(
        F.size("fields") < n, F.concat("fields", F.array_repeat(F.lit(None).cast("string"), n - F.size("fields")))
    ).otherwise(F.col("fields"))
    return recs.select("file_path", F.col("pos").alias("record_no"), "field_count", padded.alias("fields"))


def _compressed_blobs(landing: Landing) -> DataFrame:
    spec = landing.feed("txn_compressed")
    return select_blobs(landing.source(spec), spec.file_pattern)


def read_gzip_txn(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines of gzip-compressed txn deliveries, empty lines dropped."""
    blobs = _compressed_blobs(Landing(spark, landing_dir)).where(F.col("path").endswith(".gz"))
    return gzip_lines(blobs).select("file_path", F.col("pos").alias("line_no"), "value")


def read_zip_txn(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines of the first entry of each zipped txn delivery, empty lines dropped."""
    blobs = _compressed_blobs(Landing(spark, landing_dir)).where(F.col("path").endswith(".zip"))
    return zip_lines(blobs).select("file_path", "entry_name", F.col("pos").alias("line_no"), "value")


# --- CSV from records ----------------------------------------------------------------


def parse_csv_positional(records: DataFrame, columns: list[str], options: dict | None = None) -> DataFrame:
    """CSV records bound by position to all-string ``columns`` (``from_csv``, standard quoting).

    A short record leaves trailing columns NULL, extra fields are ignored
    and an empty field is NULL.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    opts.update(options or {})
    parsed = records.select("file_path", "pos", F.from_csv(F.col("value"), schema, opts).alias("_c"))
    return parsed.select("file_path", "pos", *[F.col("_c").getField(c).alias(c) for c in columns])


def parse_csv_with_header(records: DataFrame, columns: list[str], options: dict | None = None, width: int | None = None) -> DataFrame:
    """CSV records named by their file's first record (the header), output in ``columns`` order.

    Header names match ignoring case, so field order may differ per file; a
    column the header lacks, or a short record, gives NULL.  The header is
    found per file as in header stripping and joined back as one small row
    per file.
    """
    recs = drop_empty(records.select("file_path", "pos", "value"))
    edges = file_edges(recs, header=1, with_header_text=True)
    n = width or edges.agg(F.max(F.size(F.split(F.get("header_lines", 0), re.escape((options or {}).get("sep", ",")))))).first()[0] or len(columns)
    positional = [f"_f{i}" for i in range(n)]
    schema = ", ".join(f"{c} STRING" for c in positional)
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    opts.update(options or {})

    def as_array(text):
        parsed = F.from_csv(text, schema, opts)
        return F.array(*[parsed.getField(c) for c in positional])

    edges = edges.select(
        "file_path", "head_cut", F.transform(as_array(F.get("header_lines", 0)), lambda x: F.lower(F.trim(x))).alias("_names")
    )
    data = apply_edges(recs, edges).select("file_path", "pos", "_names", as_array(F.col("value")).alias("_values"))
    out = []
    for name in columns:
        idx = F.array_position("_names", name.lower()).cast("int")
        out.append(F.when(idx > 0, F.element_at("_values", idx)).alias(name))
    return data.select("file_path", "pos", *out)


def read_multi_csv_positional(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Multi-layout records (header included) parsed as CSV into six positional text columns."""
    landing = Landing(spark, landing_dir)
    n = len(landing.feed(MULTI).data_columns)
    recs = drop_empty(_records(landing, MULTI))
    return parse_csv_positional(recs, [f"c{i}" for i in range(1, n + 1)])


def read_multi_csv_header(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Multi-layout records parsed as CSV, columns named by each file's header."""
    landing = Landing(spark, landing_dir)
    names = [c.flat_name for c in landing.feed(MULTI).data_columns]
    return parse_csv_with_header(_records(landing, MULTI), names)


# --- protection and reports ------------------------------------------------------------


def curated_row_hash(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Row hash of the existing txn target's eight business columns."""
    from sparkintake.operators.conform import add_row_hash

    landing = Landing(spark, landing_dir)
    business = [c.flat_name for c in landing.feed(TXN).data_columns]
    return add_row_hash(landing.table("curated_txns"), business).select("txn_ref", "source_file", "row_hash")


VALIDATED = ("txn", "ledger", "policies", "members_json")


def quality_report(spark: SparkSession, landing_dir: str, datasets: tuple[str, ...] = VALIDATED) -> DataFrame:
    """Per dataset: files, records, accepted, rejected, files over threshold and the worst percentage."""
    from sparkintake.plans.documents import flat_members
    from sparkintake.plans.feeds import prepare_nested
    from sparkintake.plans.loads import flagged_frame

    landing = Landing(spark, landing_dir)
    parts = []
    for name in datasets:
        spec = landing.feed(name)
        if spec.reader_format == "json":
            flagged = prepare_nested(flat_members(landing, name), spec)
        else:
            flagged = flagged_frame(landing, spec)
        counts = file_quality_counts(flagged, files=landing.files(spec))
        parts.append(
            counts.agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("total").alias("records"),
                F.sum("valid").alias("accepted"),
                F.sum("invalid").alias("rejected"),
                F.count_if(F.col("error_pct") > F.lit(spec.error_threshold_pct)).alias("failing_files"),
                F.max("error_pct").alias("worst_pct"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dataset",
        F.col("files").cast("bigint"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.col("failing_files").cast("bigint"),
        F.coalesce("worst_pct", F.lit(0)).cast("int").alias("worst_pct"),
    )


# --- manifest reconciliation -------------------------------------------------------------

SOURCE_PATHS = {
    "landed_lines": "file_path",
    "json_lines": "file_path",
    "raw_blobs": "path",
    "member_snapshots": "snapshot_path",
}


def resent_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Text files that repeat the records of another file, in the same order, with the original's path.

    Files are first compared by sums of record hashes that ignore the order; only
    those with equal sums are sorted.  The original has the smallest path.
    """
    lines = Landing(spark, landing_dir).table("landed_lines").select("file_path", "pos", "value")

    def digests(*values):
        return [F.sum(F.xxhash64(*values, F.lit(seed)).cast("decimal(20,0)")).alias(f"digest_{seed}") for seed in (1, 2)]

    def repeated(files: DataFrame) -> DataFrame:
        return files.withColumns({"original": F.min("file_path").over(same), "copies": F.count("*").over(same)}).where("copies > 1")

    same = Window.partitionBy("records", "digest_1", "digest_2")
    alike = repeated(lines.groupBy("file_path").agg(F.count("*").alias("records"), *digests("value"))).select("file_path")
    ranked = lines.join(alike, "file_path").withColumn("at", F.row_number().over(Window.partitionBy("file_path").orderBy("pos", "value")))
    files = ranked.groupBy("file_path").agg(F.count("*").alias("records"), *digests("at", "value"))
    return repeated(files).where("file_path <> original").select("file_path", "original", "records")


def reconcile_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per file: listed in the manifest, content present, its dataset and source row count.

    ``status`` is ``ok`` (listed and present), ``missing`` (listed, no
    content) or ``unlisted`` (content the manifest does not list).  Each
    source is reduced to one row per file with partial counts before the
    outer join, so a very large file costs no more than a small one.
    """
    landing = Landing(spark, landing_dir)
    seen = None
    for table, col in SOURCE_PATHS.items():
        part = landing.table(table).groupBy(F.col(col).alias("file_path")).agg(F.count(F.lit(1)).alias("source_rows"))
        seen = part if seen is None else seen.unionByName(part)
    seen = seen.groupBy("file_path").agg(F.sum("source_rows").alias("source_rows"))
    manifest = landing.table("landed_files").select("file_path", F.col("dataset").alias("listed_dataset"), "landed_at")
    joined = manifest.join(seen, "file_path", "full")
    by_pattern = None
    for name in sorted(landing.feeds):
        cond = F.col("file_path").rlike(f"^(?:{landing.feed(name).file_pattern})$")
        by_pattern = F.when(cond, F.lit(name)) if by_pattern is None else by_pattern.when(cond, F.lit(name))
    listed = F.col("listed_dataset").isNotNull()
    present = F.col("source_rows").isNotNull()
    return joined.select(
        "file_path",
        F.coalesce("listed_dataset", by_pattern).alias("dataset"),
        listed.alias("in_manifest"),
        present.alias("has_content"),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        "landed_at",
        F.when(listed & present, "ok").when(listed, "missing").otherwise("unlisted").alias("status"),
    )
