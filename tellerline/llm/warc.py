"""Read and write web archives (WARC, ISO 28500), uncompressed or with one gzip member per record.

Tasks stream the files through Arrow's file systems, so a folder may be on HDFS, an object store or a shared mount,
and memory is bounded by the largest record rather than the largest file.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerline.llm.tasks import configure_session
from tellerline.sources.files import HadoopFolder
from tellerline.sources.scratch import kept

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_BYTES = 1 << 12
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 16
# Bytes of a gzip member to decompress before checking its size against the declared Content-Length.
_UNCHECKED_BYTES = 1 << 24
_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 1 << 22

_RECORD_SCHEMA = (
    "file STRING, offset BIGINT, length BIGINT, intact BOOLEAN, type STRING, record_id STRING, target_uri STRING, "
    "headers MAP<STRING, STRING>, content BINARY"
)


class Record(NamedTuple):
    """A WARC record, or an unreadable byte range with no headers. ``digest`` is the SHA-256 of the stored bytes."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    headers: dict[str, str]
    content: bytes | None


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new ``folder``; return each ``file``, ``records`` and ``bytes``.

    Every row, including duplicates, becomes a compressed resource record. Null html is stored as empty content, the
    header for a null id or URL is omitted, and line breaks in a URL are percent-encoded. Other columns are ignored.
    A task rolls over to a new file when the next record would exceed ``file_bytes``. Completed files are renamed to
    deterministic names, so task retries do not create duplicates.
    """
    target = HadoopFolder(configure_session(pages.sparkSession), folder)
    if target.names(""):
        raise FileExistsError(folder)
    target.create()
    pages = pages.selectExpr(
        "string(page_id) AS page_id",
        "string(url) AS url",
        "binary(string(html)) AS html",
    )
    write = partial(
        _write_files,
        target.uri,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes,
    )
    return kept(pages.mapInArrow(write, "file STRING, records BIGINT, bytes BIGINT"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every WARC record under ``folder``, with its location, lower-case ``headers`` keys and ``content``.

    A record is ``intact`` if its compression checksum and block digest, where present, are valid. An unreadable byte
    range yields one row that is not intact and has no content, and reading resumes at the next record. An archive that
    was compressed as a whole, rather than record by record, is unreadable.
    """

    def to_rows(file: str, records: Iterable[Record]) -> Iterator[tuple]:
        for record in records:
            header_values = map(
                record.headers.get, ("warc-type", "warc-record-id", "warc-target-uri")
            )
            yield file, record.offset, record.length, record.intact, *header_values, record.headers, record.content

    return map_archives(spark, folder, to_rows, _RECORD_SCHEMA)


def map_archives(
    spark: SparkSession,
    folder: str,
    func: Callable[[str, Iterable[Record]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each archive's path relative to ``folder`` and its records; return the rows it yields."""
    root = HadoopFolder(configure_session(spark), folder).uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = resolve_file_system(uri)
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
                rows = func(
                    uri.removeprefix(root).lstrip("/"),
                    scan_records(stream, path.endswith(".gz")),
                )
                for row_batch in batched(rows):
                    yield pa.record_batch(
                        [list(column) for column in zip(*row_batch)],
                        schema=arrow_schema,
                    )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(root).select("path").mapInArrow(process_partition, schema)


def batched(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group ``rows`` into small batches, flushing early once the binary values reach ``_BYTES_PER_BATCH``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if len(batch) == _ROWS_PER_BATCH or size >= _BYTES_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def scan_records(stream: BinaryIO, compressed: bool) -> Iterator[Record]:
    """Yield the records and unreadable byte ranges that together cover every byte of ``stream``."""
    read_record, magic = (
        (_read_member, _GZIP_MAGIC) if compressed else (_read_plain, _PLAIN_MAGIC)
    )
    size = stream.seek(0, io.SEEK_END)
    previous_end = 0
    offset = 0
    while offset < size:
        record = read_record(stream, offset, size)
        if record is None:
            offset = _find_magic(stream, magic, offset + 1, size)
            continue
        if previous_end < offset:
            yield _build_unreadable_record(stream, previous_end, offset)
        yield record
        previous_end = offset = offset + record.length
    if previous_end < size:
        yield _build_unreadable_record(stream, previous_end, size)


def build_resource_record(
    page_id: str | None, url: str | None, html: bytes, captured_at: str
) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest} {captured_at}').urn}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": url and url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + html + _BLANK_LINE


def _write_files(
    folder: str, captured_at: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(folder)
    task = TaskContext.get()
    pages = (
        page
        for batch in batches
        for page in zip(*(column.to_pylist() for column in batch.columns))
    )
    records = (
        build_resource_record(page_id, url, html or b"", captured_at)
        for page_id, url, html in pages
    )
    members = (zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) for record in records)
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        name = f"part-{task.partitionId():05}-{file_index:05}.warc.gz"
        temp_path = f"{root}/.{name}.attempt-{task.taskAttemptId()}"
        record_count = 0
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            while member is not None and (
                not record_count or size + len(member) <= file_bytes
            ):
                stream.write(member)
                record_count, size, member = (
                    record_count + 1,
                    size + len(member),
                    next(members, None),
                )
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"file": [name], "records": [record_count], "bytes": [size]}
        )


def _read_member(stream: BinaryIO, offset: int, size: int) -> Record | None:
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    hasher = hashlib.sha256()
    data = bytearray()
    end = offset
    max_bytes = _UNCHECKED_BYTES
    while not decompressor.eof:
        # A member that exceeds its declared length is not a valid record, and may be as large as a whole archive.
        if len(data) > max_bytes:
            max_bytes = (_parse_header(data)[2] or 0) + len(_BLANK_LINE)
        if end >= size or len(data) > max_bytes:
            return None
        chunk = stream.read(_READ_BYTES)
        try:
            data += decompressor.decompress(chunk)
        except zlib.error:
            return None
        consumed = len(chunk) - len(decompressor.unused_data)
        hasher.update(chunk[:consumed])
        end += consumed
    return _parse_record(bytes(data), offset, end - offset, hasher.digest())


def _read_plain(stream: BinaryIO, offset: int, size: int) -> Record | None:
    stream.seek(offset)
    _, _, end = _parse_header(stream.read(_MAX_HEADER_BYTES))
    if end is None or offset + end > size:
        return None
    stream.seek(offset)
    data = stream.read(end + len(_BLANK_LINE))
    return _parse_record(data, offset, len(data), hashlib.sha256(data).digest())


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int | None]:
    """Return the header fields and the content's start and end offsets. The end is None if the header is invalid."""
    header_end = data.find(_BLANK_LINE)
    if header_end < 0 or not data.startswith(_PLAIN_MAGIC):
        return {}, 0, None
    fields = (
        line.partition(":")
        for line in data[:header_end].decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    start = header_end + len(_BLANK_LINE)
    length = headers.get("content-length", "")
    return (
        headers,
        start,
        start + int(length) if length.isdecimal() and len(length) < 20 else None,
    )


def _parse_record(
    data: bytes, offset: int, length: int, digest: bytes
) -> Record | None:
    headers, start, end = _parse_header(data)
    if end is None or data[end:] != _BLANK_LINE:
        return None
    content = data[start:end]
    return Record(
        offset,
        length,
        digest,
        _matches_digest(content, headers.get("warc-block-digest", "")),
        headers,
        content,
    )


def _matches_digest(content: bytes, expected_digest: str) -> bool:
    """Check ``content`` against a base16 or base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_magic(stream: BinaryIO, magic: bytes, offset: int, size: int) -> int:
    for start in range(offset, size, _READ_BYTES):
        stream.seek(start)
        if (index := stream.read(_READ_BYTES + len(magic) - 1).find(magic)) >= 0:
            return start + index
    return size


def _build_unreadable_record(stream: BinaryIO, start: int, end: int) -> Record:
    stream.seek(start)
    hasher = hashlib.sha256()
    for offset in range(start, end, _BUFFER_BYTES):
        hasher.update(stream.read(min(_BUFFER_BYTES, end - offset)))
    return Record(start, end - start, hasher.digest(), False, {}, None)
