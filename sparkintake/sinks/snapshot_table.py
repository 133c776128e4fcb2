"""A table of files behind numbered snapshots, as a Spark data source.

``SnapshotTable`` is registered with ``spark.dataSource.register`` and addressed as
``snapshot_table``, with the options ``folder`` and ``table``.  Every task of a write makes one
data file.  The job's commit then writes the next snapshot, which lists all files of the
table; readers follow the latest one.  Until that file is there nothing of the write can be
seen, and of two writers that commit at the same time one fails.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "snapshot_table"


@dataclass
class DataFile(WriterCommitMessage):
    """A data file that one task has finished."""

    name: str
    rows: int


@dataclass
class FilePartition(InputPartition):
    name: str


class _Store:
    """The folder of one table."""

    def __init__(self, options: dict):
        missing = [name for name in ("folder", "table") if not options.get(name)]
        if missing:
            raise ValueError(f"{FORMAT} needs the option(s) {', '.join(missing)}")
        self.root = re.sub("^file:/+", "/", f"{options['folder'].rstrip('/')}/{options['table']}")

    def files(self) -> tuple[fs.FileSystem, str]:
        return (fs.LocalFileSystem(), self.root) if self.root.startswith("/") else fs.FileSystem.from_uri(self.root)

    def latest(self) -> tuple[int, dict]:
        """The number and content of the latest snapshot; 0 and nothing for a new table."""
        system, root = self.files()
        found = system.get_file_info(fs.FileSelector(f"{root}/snapshots", allow_not_found=True))
        number = max((int(f.base_name.removesuffix(".json")) for f in found if f.base_name.endswith(".json")), default=0)
        if not number:
            return 0, {"schema": None, "files": []}
        with system.open_input_stream(f"{root}/snapshots/{number:08d}.json") as stream:
            return number, json.loads(stream.read())

    def add_snapshot(self, number: int, content: dict) -> None:
        """Write a snapshot under its number, unless another writer has."""
        system, root = self.files()
        system.create_dir(f"{root}/snapshots", recursive=True)
        draft, final = f"{root}/snapshots/{uuid.uuid4().hex}.draft", f"{root}/snapshots/{number:08d}.json"
        with system.open_output_stream(draft) as stream:
            stream.write(json.dumps(content).encode())
        if system.get_file_info(final).type != fs.FileType.NotFound:
            system.delete_file(draft)
            raise RuntimeError(f"another write committed snapshot {number} first")
        system.move(draft, final)


class SnapshotReader(DataSourceReader):
    def __init__(self, store: _Store, schema: T.StructType):
        self.store, self.schema = store, schema

    def partitions(self) -> list[FilePartition]:
        return [FilePartition(name) for name in self.store.latest()[1]["files"]]

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        system, root = self.store.files()
        with pq.ParquetFile(f"{root}/data/{partition.name}", filesystem=system) as file:
            yield from file.iter_batches()


class SnapshotWriter(DataSourceArrowWriter):
    def __init__(self, store: _Store, schema: T.StructType, overwrite: bool):
        self.store, self.schema, self.overwrite = store, schema, overwrite
        self.base = store.latest()[0]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> DataFile | None:
        system, root = self.store.files()
        name, rows, writer = f"{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                if writer is None:
                    system.create_dir(f"{root}/data", recursive=True)
                    writer = pq.ParquetWriter(f"{root}/data/{name}", batch.schema, filesystem=system, compression="zstd")
                writer.write_batch(batch)
                rows += batch.num_rows
        finally:
            if writer:
                writer.close()
        return DataFile(name if writer else "", rows)

    def commit(self, messages: list[DataFile | None]) -> None:
        _, before = self.store.latest()
        added = [m.name for m in messages if m and m.rows]
        schema = json.loads(self.schema.json()) if self.overwrite or not before["schema"] else before["schema"]
        self.store.add_snapshot(self.base + 1, {"schema": schema, "files": ([] if self.overwrite else before["files"]) + added})

    def abort(self, messages: list[DataFile | None]) -> None:
        """Remove the files that tasks of this write had finished; no snapshot lists them."""
        system, root = self.store.files()
        for message in messages:
            if message and message.name:
                system.delete_file(f"{root}/data/{message.name}")


class SnapshotTable(DataSource):
    """Reads and appends to (or overwrites) one table; a table is created by its first write."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> T.StructType:
        schema = _Store(self.options).latest()[1]["schema"]
        if schema is None:
            raise ValueError(f"there is no table {self.options.get('table')!r} in {self.options.get('folder')!r}")
        return T.StructType.fromJson(schema)

    def reader(self, schema: T.StructType) -> SnapshotReader:
        return SnapshotReader(_Store(self.options), schema)

    def writer(self, schema: T.StructType, overwrite: bool) -> SnapshotWriter:
        return SnapshotWriter(_Store(self.options), schema, overwrite)
