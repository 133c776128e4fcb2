"""Feed specifications: the options and target columns of one dataset.

A feed is described by one row of a specification table and its rows in a
column table (see :func:`load_feed`).  Both are small configuration tables;
they are read to the driver once per job to build the Spark plan, never the
data itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sparkintake.functions.types import parse_type

ROLE_DATA = "data"
ROLE_TAG = "tag"
ROLE_HEADER = "header"
ROLE_AUDIT = "audit"


@dataclass(frozen=True)
class ColumnSpec:
    """One target column: name, Spark type, optional source name and format."""

    name: str
    data_type: str
    role: str = ROLE_DATA
    source_name: str | None = None
    format: str | None = None
    ordinal: int = 0

    @property
    def dtype(self) -> T.DataType:
        """The Spark type; ``timestamp`` means a wall-clock ``timestamp_ntz``."""
        dtype = parse_type(self.data_type)
        if isinstance(dtype, T.TimestampType):
            return T.TimestampNTZType()
        return dtype

    @property
    def flat_name(self) -> str:
        """Dotted nested names become underscore-joined column names."""
        return self.name.replace(".", "_")


@dataclass(frozen=True)
class FeedSpec:
    """Options of one dataset's load."""

    dataset: str
    source_table: str = ""
    reader_format: str = "delimited"
    file_pattern: str = ".*"
    encoding: str | None = "UTF-8"
    record_delimiter: str | None = "\n"
    field_delimiter: str | None = ","
    header_lines: int = 0
    footer_lines: int = 0
    record_format: str | None = None
    cleanse_regex: str | None = None
    record_layout: str | None = None
    tag_pattern: str | None = None
    tag_columns: tuple[str, ...] = ()
    header_pattern: str | None = None
    header_columns: tuple[str, ...] = ()
    error_threshold_pct: float = 100.0
    target_table: str = ""
    write_mode: str = "append"
    partition_columns: tuple[str, ...] = ()
    hash_column: str | None = None
    encrypt_columns: tuple[str, ...] = ()
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    def with_options(self, **changes) -> "FeedSpec":
        return replace(self, **changes)

    @property
    def validating(self) -> bool:
        """A threshold of 100 or more switches validation off."""
        return self.error_threshold_pct < 100.0

    def by_role(self, *roles: str) -> list[ColumnSpec]:
        return [c for c in self.columns if c.role in roles]

    @property
    def data_columns(self) -> list[ColumnSpec]:
        return self.by_role(ROLE_DATA)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name or c.flat_name == name:
                return c
        raise KeyError(f"{self.dataset} has no column {name!r}")


def _split_list(value: str | None) -> tuple[str, ...]:
    if not value:
        return ()
    return tuple(v.strip() for v in value.split(",") if v.strip())


def feed_from_row(row: dict, columns: list[dict]) -> FeedSpec:
    cols = tuple(
        ColumnSpec(
            name=c["column_name"],
            data_type=c["data_type"],
            role=c.get("role") or ROLE_DATA,
            source_name=c.get("source_name"),
            format=c.get("format"),
            ordinal=int(c["ordinal"]),
        )
        for c in sorted(columns, key=lambda c: c["ordinal"])
    )
    return FeedSpec(
        dataset=row["dataset"],
        source_table=row.get("source_table") or "",
        reader_format=row.get("reader_format") or "delimited",
        file_pattern=row.get("file_pattern") or ".*",
        encoding=row.get("encoding"),
        record_delimiter=row.get("record_delimiter"),
        field_delimiter=row.get("field_delimiter"),
        header_lines=int(row.get("header_lines") or 0),
        footer_lines=int(row.get("footer_lines") or 0),
        record_format=row.get("record_format"),
        cleanse_regex=row.get("cleanse_regex"),
        record_layout=row.get("record_layout"),
        tag_pattern=row.get("tag_pattern"),
        tag_columns=_split_list(row.get("tag_columns")),
        header_pattern=row.get("header_pattern"),
        header_columns=_split_list(row.get("header_columns")),
        error_threshold_pct=float(row.get("error_threshold_pct") if row.get("error_threshold_pct") is not None else 100.0),
        target_table=row.get("target_table") or "",
        write_mode=row.get("write_mode") or "append",
        partition_columns=_split_list(row.get("partition_columns")),
        hash_column=row.get("hash_column"),
        encrypt_columns=_split_list(row.get("encrypt_columns")),
        columns=cols,
    )


def load_feed(specs: DataFrame, columns: DataFrame, dataset: str) -> FeedSpec:
    """Build the :class:`FeedSpec` of ``dataset`` from the two configuration tables.

    Repeated column rows (equal in dataset and ordinal) are copies and count
    once.  An unknown dataset is an error.
    """
    rows = [r.asDict() for r in specs.where(specs.dataset == dataset).collect()]
    if not rows:
        raise KeyError(f"unknown dataset {dataset!r}")
    col_rows = {}
    for r in columns.where(columns.dataset == dataset).collect():
        d = r.asDict()
        col_rows.setdefault(int(d["ordinal"]), d)
    return feed_from_row(rows[0], list(col_rows.values()))


def list_datasets(specs: DataFrame) -> list[str]:
    return sorted({r["dataset"] for r in specs.select("dataset").distinct().collect()})
