"""A landing zone held as tables in one folder.

The folder holds one Parquet table per name: raw records of line-based
files (``landed_lines``), whole files (``raw_blobs``), JSON Lines records
(``json_lines``), columnar snapshot deliveries (``member_snapshots``), the
delivery manifest (``landed_files``), existing targets, and the feed
configuration (``feed_specs``, ``feed_columns``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.functions.text import full_match, path_below
from sparkintake.operators.records import match_files
from sparkintake.sources.text_files import read_text_records
from sparkintake.spec import FeedSpec, feed_from_row


LINES = "landed_lines"


def _path_column(source: DataFrame) -> str:
    return "path" if "path" in source.columns else "file_path"


class Landing:
    """Tables of one landing zone, and the feed specifications it carries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def feeds(self) -> dict[str, FeedSpec]:
        """Every dataset's :class:`FeedSpec` (the configuration tables are small)."""
        specs = [r.asDict() for r in self.table("feed_specs").collect()]
        cols: dict[str, dict[int, dict]] = {}
        for r in self.table("feed_columns").collect():
            d = r.asDict()
            cols.setdefault(d["dataset"], {}).setdefault(int(d["ordinal"]), d)
        out = {}
        for row in specs:
            out.setdefault(row["dataset"], feed_from_row(row, list(cols.get(row["dataset"], {}).values())))
        return out

    def feed(self, dataset: str) -> FeedSpec:
        try:
            return self.feeds[dataset]
        except KeyError:
            raise KeyError(f"unknown dataset {dataset!r}") from None

    def source(self, spec: FeedSpec, without: DataFrame | None = None) -> DataFrame:
        """The feed's source rows, less those of the files that ``without`` lists as ``file_path``."""
        rows = self.table(spec.source_table)
        if without is None:
            return rows
        path = _path_column(rows)
        return rows.join(without.select(F.col("file_path").alias(path)), path, "left_anti")

    def files(self, spec: FeedSpec, without: DataFrame | None = None) -> DataFrame:
        """The distinct ``file_path`` of every file the feed's pattern claims, also of files without records."""
        rows = self.source(spec, without)
        return match_files(rows.select(F.col(_path_column(rows)).alias("file_path")), spec.file_pattern).distinct()

    def per_file_option(self, path: Column, source_table: str, option: str) -> tuple[Column, int]:
        """An integer option of the dataset whose pattern fully matches ``path``.

        Returns the column (0 for paths no dataset claims) and its maximum.
        """
        expr = None
        top = 0
        for spec in self.feeds.values():
            if spec.source_table != source_table:
                continue
            value = int(getattr(spec, option) or 0)
            top = max(top, value)
            cond = full_match(path, spec.file_pattern)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        if expr is None:
            return F.lit(0), 0
        return expr.otherwise(F.lit(0)), top


class FileLanding(Landing):
    """A landing zone whose line-based records are text files below ``folder``.

    Feed specifications come from the tables in ``configuration``.  Patterns are
    matched on the path below the folder, such as ``/txn/day.txt``.
    """

    def __init__(self, spark: SparkSession, folder: str, configuration: str):
        super().__init__(spark, configuration)
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.records if name == LINES else super().table(name)

    @cached_property
    def records(self) -> DataFrame:
        """The records of all files.  The folder is listed once, so every step of a load sees the same files."""
        records = read_text_records(self.spark, self.folder)
        return records.withColumn("file_path", path_below(F.col("file_path"), self.folder))

    def all_files(self) -> DataFrame:
        """The ``file_path`` of every file below the folder, empty ones too, from Spark's listing of it."""
        paths = self.spark.createDataFrame([(path,) for path in self.records.inputFiles()], "path string")
        return paths.select(path_below(F.col("path"), self.folder).alias("file_path"))

    def files(self, spec: FeedSpec, without: DataFrame | None = None) -> DataFrame:
        claimed = match_files(self.all_files(), spec.file_pattern)
        return claimed if without is None else claimed.join(without, "file_path", "left_anti")
