"""The ``warc`` data source, which exposes web archives as a table with one row per record.

Small files are packed into partitions by size, and large ``.gz`` files are split. Each record's headers
are parsed first and tested against the pushed-down predicates. Its HTTP headers and payload are decoded
only if the record matches and the schema includes them, so specify only the columns you need.

Any column that is not in ``RECORD_SCHEMA`` maps to a header by name: ``page_id`` maps to
``WARC-Page-Id``. Missing headers and invalid values in integer columns are read as null.
Paths are resolved as in Spark, so a path without a scheme refers to Hadoop's default file system. Files
are accessed through pyarrow, and schemes it does not support are rejected.

Prefer :func:`read_warc` to ``spark.read.format("warc")``. Spark 4.1 caches the predicates last
pushed into a loaded Python source and applies them to every other use of it, so a DataFrame returned
directly by ``load`` must not be reused with different filters.
"""

import io
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.llm.warc_format import (
    WarcFileReader,
    decode_payload,
    encode_record,
    gzip_member,
)

RECORD_SCHEMA = (
    "file string, record_type string, record_id string, date string, target_uri string, content_type string, "
    "content_length long, payload_digest string, refers_to string, "
    "http_status int, http_content_type string, http_content_length long, payload binary"
)

# Columns whose header name is not "WARC-" followed by the column name in title case.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_HTTP_HEADERS = {
    "http_status": ":status",
    "http_content_type": "content-type",
    "http_content_length": "content-length",
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
# Supported Hadoop URI schemes, mapped to their pyarrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}
_LOCATION = re.compile(r"(?:([^:/]+):)?(?://([^/]*))?(.*)", re.DOTALL)
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 1 << 20


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    default_fs = spark._jsparkSession.sessionState().newHadoopConf().get("fs.defaultFS")
    # Spark looks for a source of the same name in the thread's active session, which may not be this one.
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(
            type(
                WarcSource.__name__, (WarcSource,), {"default_file_system": default_fs}
            )
        )
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def qualify_path(location: str, default_file_system: str) -> str:
    """Qualify a location as ``scheme://authority/path``, taking missing parts from the default file system."""
    scheme, authority, path = _LOCATION.fullmatch(location).groups()
    default_scheme, default_authority, _ = _LOCATION.fullmatch(
        default_file_system
    ).groups()
    scheme = (scheme or default_scheme).lower()
    authority = authority or scheme == default_scheme and default_authority
    if scheme not in _SCHEMES:
        raise ValueError(
            f"Archives cannot be reached by {scheme}:, only by {', '.join(_SCHEMES)}: {location}"
        )
    if scheme == "file":
        return f"file://{os.path.abspath(path)}"
    if not authority or path[:1] not in ("", "/"):
        raise ValueError(
            f"A location on {scheme} needs a host or bucket and an absolute path: {location}"
        )
    return f"{_SCHEMES[scheme]}://{authority}{path}"


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read records from a file, or from all files under a folder whose names do not start with ``_`` or ``.``.

    The ``where`` condition is pushed down. Filters applied to the result are evaluated by Spark, so the
    returned DataFrame is safe to reuse.

    The ``partition_bytes`` option (default ``spark.sql.files.maxPartitionBytes``) limits how much data is
    packed into a partition. Larger ``.gz`` files are split at gzip member boundaries. Uncompressed and
    single-member gzip files are not splittable, so each is read by one task. An empty folder returns no rows.
    A corrupt file raises an error unless ``on_damage`` is ``skip``, which keeps the records before the
    corruption and therefore disables file splitting.
    """
    register(spark)
    options.setdefault(
        "partition_bytes",
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
        .where(where)
    )
    # Sampling at 1.0 keeps every row and acts as a barrier: the optimiser does not push filters through it.
    return records.sample(1.0, seed=0)


def write_warc(records: DataFrame, folder: str, **options) -> None:
    """Append records to the folder as new files. The ``block`` column is the content; all others are headers.

    Options: ``file_bytes`` (default 128 MB), after which a task rolls over to a new file, and the gzip
    ``level`` (default 3; 0 disables compression). Files get their final names only after all tasks succeed.
    """
    register(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(folder)


class WarcSource(datasource.DataSource):
    #: Set by :func:`register`, because a data source has no access to the session.
    default_file_system: str

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(to_arrow_schema(schema), self._qualified_options())

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode append.")
        return WarcWriter(self._qualified_options())

    def _qualified_options(self) -> dict[str, str]:
        return {
            **self.options,
            "path": qualify_path(self.options["path"], self.default_file_system),
        }


class _Split(NamedTuple):
    """A byte range within a file."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: pa.Schema, options: dict[str, str]):
        self.schema, self.path = schema, options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self.skip_damage = options.get("on_damage") == "skip"
        self.pushed: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.pushed = [
            pred for pred in filters if _get_predicate_column(pred) != "payload"
        ]
        return [pred for pred in filters if _get_predicate_column(pred) == "payload"]

    def partitions(self) -> list[datasource.InputPartition]:
        file_system, root = _resolve_file_system(self.path)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            listing = file_system.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                entry
                for entry in listing
                if entry.is_file and not _is_hidden(entry.path.removeprefix(root))
            ]
        path_filters = [
            pred for pred in self.pushed if _get_predicate_column(pred) == "file"
        ]
        matched_files = (
            file
            for file in files
            if all(_evaluate_predicate(pred, file.path) for pred in path_filters)
        )
        groups = [[]]
        remaining_bytes = self.partition_bytes
        for split in sorted(
            chain.from_iterable(map(self._splits, matched_files)),
            key=lambda s: (-s.size, s),
        ):
            if split.size > remaining_bytes and groups[-1]:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(split)
            remaining_bytes -= split.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, payload_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _splits(self, file: fs.FileInfo) -> list[_Split]:
        splittable = file.path.endswith(".gz") and not self.skip_damage
        offsets = (
            range(self.partition_bytes, file.size, self.partition_bytes)
            if splittable
            else ()
        )
        return [
            _Split(file.path, *bounds) for bounds in pairwise([0, *offsets, file.size])
        ]

    def _records(self, split: _Split) -> Iterator[dict]:
        path, columns = split.path, set(self.schema.names)
        warc_filter = self._sieve(
            {
                name: _header(name).lower()
                for name in columns - {"file", "payload", *_HTTP_HEADERS}
            }
        )
        http_filter = self._sieve(
            {name: header for name, header in _HTTP_HEADERS.items() if name in columns}
        )
        needs_block = not columns.isdisjoint({"payload", *_HTTP_HEADERS})
        with io.BufferedReader(
            _resolve_file_system(self.path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            reader = WarcFileReader(file, split.start, split.stop)
            try:
                for headers in reader:
                    if warc_filter(headers, row := {"file": path}):
                        is_http = (
                            headers.get("content-type", "")
                            .lower()
                            .startswith("application/http")
                        )
                        if http_filter(
                            http_headers := (
                                reader.http_headers() if needs_block and is_http else {}
                            ),
                            row,
                        ):
                            if "payload" in columns:
                                row["payload"] = decode_payload(
                                    reader.rest_of_block(), http_headers
                                )
                            yield row
            except ValueError as error:
                if not self.skip_damage:
                    raise ValueError(f"{path}: {error}") from error

    def _sieve(self, headers_by_column: dict[str, str]) -> Callable[[dict, dict], bool]:
        """Build a function that copies the given headers into a row and evaluates their pushed-down predicates."""
        int_widths = {
            field.name: field.type.bit_width
            for field in self.schema
            if pa.types.is_integer(field.type)
        }
        predicates = [
            (pred, _get_predicate_column(pred))
            for pred in self.pushed
            if _get_predicate_column(pred) in headers_by_column
        ]

        def populate_and_filter(headers: dict, row: dict) -> bool:
            for column, header in headers_by_column.items():
                value = headers.get(header)
                row[column] = (
                    _parse_int(value, int_widths[column])
                    if column in int_widths
                    else value
                )
            return all(
                _evaluate_predicate(pred, row[column]) for pred, column in predicates
            )

        return populate_and_filter


@dataclass
class _Written(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files for each task attempt, and renames those of successful attempts on commit."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", 128 << 20))
        self.level = int(options.get("level", 3))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        file_system, folder = _resolve_file_system(self.path)
        file_system.create_dir(folder)
        file_names = []
        records = chain.from_iterable(map(self._encoded, batches))
        for first_record in records:
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}"
            )
            with file_system.open_output_stream(
                f"{folder}/_{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                remaining_bytes = self.file_bytes - file.write(first_record)
                while remaining_bytes > 0 and (record := next(records, None)):
                    remaining_bytes -= file.write(record)
        return _Written(file_names)

    def commit(self, messages: list[_Written]) -> None:
        file_system, folder = _resolve_file_system(self.path)
        file_system.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[_Written | None]) -> None:
        file_system, folder = _resolve_file_system(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(f"{folder}/_{name}")

    def _encoded(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        headers = batch.drop_columns("block")
        headers = headers.rename_columns(list(map(_header, headers.schema.names)))
        for fields, block in zip(headers.to_pylist(), batch["block"]):
            record = encode_record(fields, block.as_py() or b"")
            yield gzip_member(record, self.level) if self.level else record


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a location produced by :func:`qualify_path`."""
    if location.startswith("file://"):
        return fs.LocalFileSystem(), location.removeprefix("file://")
    return fs.FileSystem.from_uri(location)


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_path.split("/"))


def _header(column: str) -> str:
    return _HEADERS.get(column) or f"WARC-{column.title().replace('_', '-')}"


def _parse_int(text: str | None, bits: int) -> int | None:
    try:
        return (
            number
            if -(1 << bits - 1) <= (number := int(text)) < 1 << bits - 1
            else None
        )
    except (TypeError, ValueError):
        return None


def _get_predicate_column(predicate: datasource.Filter) -> str:
    return (
        _get_predicate_column(predicate.child)
        if isinstance(predicate, datasource.Not)
        else predicate.attribute[0]
    )


def _evaluate_predicate(predicate: datasource.Filter, value) -> bool | None:
    """Evaluate a predicate on a value using SQL three-valued logic, returning None for unknown."""
    match predicate:
        case datasource.Not(child):
            return (
                None
                if (result := _evaluate_predicate(child, value)) is None
                else not result
            )
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
