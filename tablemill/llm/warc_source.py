"""Python data source for the ``warc`` format.

The reader plans partitions by file size and supports predicate pushdown on header columns. Each
record's header is parsed first, so the content block of a filtered-out record is never decoded.
Each write task creates its own archives, which become visible only when the whole job commits.
"""

import heapq
import io
import math
import operator
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tablemill.llm.http_body import decode_body
from tablemill.llm.warc_format import (
    HEADER_TERMINATOR,
    CorruptArchiveError,
    serialize_record,
    scan_records,
)

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 2**20

# Columns that map directly to a WARC header field.
_COLUMN_TO_WARC_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_COLUMN_TO_WARC_FIELD, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "archive": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_FILTER_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


class WarcDataSource(source.DataSource):
    """Reads a WARC file or directory as one row per record, and writes directories of archives.

    Read options: ``payloads`` (false skips content blocks and leaves ``http_head`` and ``payload``
    null), ``decode`` (false leaves HTTP bodies chunked and compressed as they were sent),
    ``partition_bytes`` and ``min_partitions``. Write options: ``compress`` and ``file_bytes``.
    Writing requires the ``headers`` and ``block`` columns. The path must be accessible to pyarrow.

    Spark 4.1 keeps a single set of pushed filters per loaded Python source, so applying different
    filters to the same DataFrame returns incorrect rows. ``read_warc`` returns a DataFrame that is
    safe to reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives can be added to a folder, but are never overwritten."
            )
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    """Plans input partitions and reads their WARC records as Arrow batches."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.decode = options.get("decode", "true").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[source.InputPartition]:
        """Assign whole files, largest first, to the partition with the fewest bytes."""
        files = sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        )
        partitions_by_size = math.ceil(
            sum(file.size for file in files) / self.partition_bytes
        )
        num_partitions = max(
            1, min(len(files), max(partitions_by_size, self.min_partitions))
        )
        size_heap = [(0, index) for index in range(num_partitions)]
        paths = [[] for _ in range(num_partitions)]
        for file in files:
            partition_size, index = size_heap[0]
            paths[index].append(file.path)
            heapq.heapreplace(size_heap, (partition_size + file.size, index))
        return list(map(source.InputPartition, paths))

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def _records(self, path: str) -> Iterator[dict]:
        file_system, _ = _resolve(self.path)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as stream:
            try:
                for headers, read_block in scan_records(stream):
                    row = {
                        name: headers.get(field)
                        for name, field in _COLUMN_TO_WARC_FIELD.items()
                    }
                    row["content_length"] = int(headers["content-length"])
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        if self.payloads:
                            row |= _extract_payload(
                                row["content_type"], read_block(), self.decode
                            )
                        yield row | {"headers": headers, "archive": path}
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """Names of the archives written by one task, staged with a dot prefix until the job commits."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes WARC records. Output of failed or duplicate task attempts stays hidden from readers."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.compress = options.get("compress", "true").lower() == "true"
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _resolve(self.path)
        file_system.create_dir(output_dir)
        records = (
            serialize_record(headers.as_py(), block.as_py() or b"", self.compress)
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"])
        )
        file_names = []
        for first_record in records:
            file_names.append(
                f"{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
            )
            staging_path = f"{output_dir}/.{file_names[-1]}"
            with file_system.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve(self.path)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")


def _resolve(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _list_archives(path: str) -> list[arrow_fs.FileInfo]:
    """List the file at ``path``, or all archives under it recursively.

    Directory listings skip files and subdirectories that start with a dot or underscore.
    """
    file_system, root = _resolve(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    return [
        file
        for file in file_system.get_file_info(
            arrow_fs.FileSelector(root, recursive=True)
        )
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and not re.search(r"(^|/)[._]", file.path.removeprefix(root))
    ]


def _is_header_filter(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_header_filter(predicate.child)
    supported_types = (
        *_FILTER_OPERATORS,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
    )
    header_cols = (*_COLUMN_TO_WARC_FIELD, "content_length")
    return (
        isinstance(predicate, supported_types)
        and ".".join(predicate.attribute) in header_cols
    )


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _extract_payload(content_type: str | None, block: bytes, decode: bool) -> dict:
    """Extract a content block's payload, splitting HTTP messages into head and body."""
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    raw_head, _, body = block.partition(HEADER_TERMINATOR)
    head = raw_head.decode("latin-1")
    return {"http_head": head, "payload": decode_body(head, body) if decode else body}
