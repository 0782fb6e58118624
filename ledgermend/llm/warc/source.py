"""The `warc` data source: parallel reads with header predicate pushdown, and atomic writes."""

from __future__ import annotations

import io
import operator
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ledgermend.llm.warc.records import Record, encode_record, gzip_member, read_records
from ledgermend.storage.files import StoragePath

# WARC headers exposed as top-level columns, keyed by column name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_CONTENT_COLUMNS = ("http_head", "payload")
_PUSHDOWN_COLUMNS = {"file", "offset", "content_length", *HEADER_COLUMNS}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
}
_NULL_AWARE_FILTERS = (
    datasource.IsNull,
    datasource.IsNotNull,
    datasource.EqualNullSafe,
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIX = ".offsets"
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 10_000
_BUFFER_BYTES = 1 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    **options: object,
) -> DataFrame:
    """Read an archive, or all archives under a directory, into a DataFrame with `RECORD_SCHEMA`.

    Predicates on header columns in `where` are pushed down and evaluated before a block is read.
    Blocks are only read if `payload` or `http_head` is selected. Missing headers are null, the keys
    of `other_headers` are lowercase, and a directory without archives yields no rows. A corrupt
    archive fails the read with an error that names the file.
    """
    schema = pa.schema(map(RECORD_SCHEMA.field, columns or RECORD_SCHEMA.names))
    reader = (
        _register_data_source(spark)
        .read.format("warc")
        .schema(from_arrow_schema(schema))
    )
    options.setdefault("split_bytes", _get_max_partition_bytes(spark))
    records = reader.load(StoragePath(spark, path).uri(), **options)
    filtered = records if where is None else records.where(where)
    # Spark 4.1 keeps one set of pushed filters per loaded table, so two scans that push different
    # filters get each other's rows. This non-deterministic filter blocks any further pushdown.
    return filtered.where(spark_partition_id() >= 0)


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append archives to a directory, writing one record per row.

    No archive is visible until all tasks have finished. Columns outside `RECORD_SCHEMA` are
    ignored, null headers are omitted, and a null payload is written as empty.
    """
    spark = _register_data_source(records.sparkSession)
    projected = records.select(
        *(name for name in RECORD_SCHEMA.names if name in records.columns)
    )
    projected.write.save(StoragePath(spark, path).uri(), "warc", "append", **options)


class WarcDataSource(datasource.DataSource):
    """Data source for WARC files on any PyArrow file system. Use it through `read_warc`.

    The read option is `split_bytes`. The write options are `gzip_level` (0 for no compression),
    `file_bytes`, and `index_bytes`, the interval between the offsets at which a file can be split.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added; write in append mode")
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """A byte range of a file. `start` and `end` are aligned to indexed record offsets on read."""

    path: str
    start: int
    end: int
    size: int


@dataclass
class WarcPartition(datasource.InputPartition):
    ranges: list[FileRange]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: pa.Schema) -> None:
        self._uri = options["path"]
        self._split_bytes = int(options.get("split_bytes", 128 << 20))
        self._schema = schema
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[WarcPartition]:
        """Split indexed files into byte ranges, and pack small ranges into shared partitions."""
        partitions = [WarcPartition([])]
        partition_bytes = 0
        for split in self._ranges():
            if (
                partition_bytes
                and partition_bytes + split.end - split.start > self._split_bytes
            ):
                partitions.append(WarcPartition([]))
                partition_bytes = 0
            partitions[-1].ranges.append(split)
            partition_bytes += split.end - split.start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.ranges)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[FileRange]:
        filesystem, path = _file_system(self._uri)
        if filesystem.get_file_info(path).is_file:
            file_infos = filesystem.get_file_info([path, path + _INDEX_SUFFIX])
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        sizes = {
            file.path: file.size for file in file_infos if file.is_file and file.size
        }
        for file, size in sorted(sizes.items()):
            if file == path or file.endswith(_ARCHIVE_SUFFIXES):
                step = self._split_bytes if file + _INDEX_SUFFIX in sizes else size
                for start in range(0, size, step):
                    yield FileRange(file, start, min(start + step, size), size)

    def _rows(self, split: FileRange) -> Iterator[dict[str, Any]]:
        filesystem, _ = _file_system(self._uri)
        needs_content = any(name in self._schema.names for name in _CONTENT_COLUMNS)
        with io.BufferedReader(
            filesystem.open_input_file(split.path), _BUFFER_BYTES
        ) as file:
            try:
                for record in read_records(
                    file, *_align_to_record_bounds(filesystem, split)
                ):
                    row = _build_header_row(record, split.path)
                    if all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        if needs_content:
                            row.update(
                                zip(_CONTENT_COLUMNS, record.content(), strict=True)
                            )
                        yield row
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{split.path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages output in pending files that readers ignore, so failed or retried tasks are safe."""

    _PENDING = ".pending"

    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._level = int(options.get("gzip_level", 1))
        self._file_bytes = int(options.get("file_bytes", 1 << 30))
        self._index_bytes = int(options.get("index_bytes", 1 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _file_system(self._uri)
        filesystem.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        paths = []
        for first_record in records:
            path = f"{output_dir}/part-{uuid.uuid4().hex}{_ARCHIVE_SUFFIXES[self._level > 0]}"
            offsets = self._fill(filesystem, path, chain([first_record], records))
            with filesystem.open_output_stream(
                path + _INDEX_SUFFIX + self._PENDING
            ) as index:
                index.write("".join(f"{offset}\n" for offset in offsets).encode())
            paths += [path + _INDEX_SUFFIX, path]
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _file_system(self._uri)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path + self._PENDING, path)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> list[int]:
        """Write records until the file reaches `file_bytes`, and return its index offsets."""
        offsets, size = [0], 0
        with filesystem.open_output_stream(
            path + self._PENDING, None, _BUFFER_BYTES
        ) as file:
            for record in records:
                if size - offsets[-1] >= self._index_bytes:
                    offsets.append(size)
                size += file.write(record)
                if size >= self._file_bytes:
                    break
        return offsets

    def _encode(self, row: Mapping[str, Any]) -> bytes:
        column_headers = (
            (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
        )
        headers = chain(column_headers, row.get("other_headers") or ())
        head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        record = encode_record(
            {name: value for name, value in headers if value is not None},
            head + (row.get("payload") or b""),
        )
        return gzip_member(record, self._level) if self._level else record


def _register_data_source(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves data sources through the thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    return spark


def _get_max_partition_bytes(spark: SparkSession) -> int:
    """Return `spark.sql.files.maxPartitionBytes` in bytes, whatever unit it was set in."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), str(Path(re.sub("^file:/*", "/", uri)).absolute())
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _align_to_record_bounds(
    filesystem: fs.FileSystem, split: FileRange
) -> tuple[int, int]:
    """Round both ends of a range up to the next record offset in the index."""
    if (split.start, split.end) == (0, split.size):
        return 0, split.size
    with filesystem.open_input_stream(split.path + _INDEX_SUFFIX) as index:
        offsets = [*map(int, index.read().split()), split.size]
    return (
        offsets[bisect_left(offsets, split.start)],
        offsets[bisect_left(offsets, split.end)],
    )


def _build_header_row(record: Record, path: str) -> dict[str, Any]:
    headers = dict(record.headers)
    row = {
        column: headers.pop(header.lower(), None)
        for column, header in HEADER_COLUMNS.items()
    }
    del headers["content-length"]
    row.update(
        file=path,
        offset=record.offset,
        content_length=record.length,
        other_headers=headers,
    )
    return row


def _can_push_down(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _can_push_down(condition.child)
    is_supported = type(condition) in _COMPARISONS or isinstance(
        condition, _NULL_AWARE_FILTERS
    )
    return is_supported and ".".join(condition.attribute) in _PUSHDOWN_COLUMNS


def _evaluate_filter(
    condition: datasource.Filter, row: Mapping[str, Any]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where `None` means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_AWARE_FILTERS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if value is None or condition.value is None:
        return None
    return _COMPARISONS[type(condition)](value, condition.value)
