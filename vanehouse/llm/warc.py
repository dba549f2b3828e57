"""Read WARC files (ISO 28500) into a DataFrame of records."""

import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from vanehouse.operators.rows import union_all

# Maps output column names to WARC header field names.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "fetched_at": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RECORDS = pa.schema(
    {
        **dict.fromkeys(_FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER = b"\x1f\x8b\x08"
# The magic bytes that start a record, by file extension.
_RECORD_STARTS = {".warc": b"WARC/1.", ".gz": _GZIP_MEMBER}
_BLANK_LINE = re.compile(rb"\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\n]*")
_FOLD = re.compile(r"\r?\n[ \t]+")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path``; see ``parse_warc`` for the output format.

    Files named ``*.warc`` or ``*.gz`` are streamed, so they can be of any size. Other files are
    read fully into memory.
    """
    streamed_dfs = [
        _parse_partitions(
            _read_file_chunks(spark, path, extension, magic),
            partial(_parse_files, magic),
        )
        for extension, magic in _RECORD_STARTS.items()
    ]
    extension = regexp_extract("_metadata.file_name", r"\.[^.]*$", 0)
    other_files = (
        spark.read.format("binaryFile")
        .load(path)
        .where(~extension.isin(*_RECORD_STARTS))
    )
    return union_all([*streamed_dfs, parse_warc(other_files)])


def parse_warc(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse a binary column of WARC data, optionally gzipped, into one row per record.

    ``fetched_at`` is in UTC. HTTP response records have a ``status``, ordered ``headers`` with
    lower-case names, and the raw body in ``payload``. For other records, the payload is the whole
    content block. Null or empty data yields no records. Corrupt data yields a row with an
    ``error``, and parsing resumes at the next record or gzip member that can be found.
    """
    return _parse_partitions(archives.select(column), _parse_contents)


def _read_file_chunks(
    spark: SparkSession, path: str, extension: str, separator: bytes
) -> DataFrame:
    """Split each ``file`` on ``separator`` into ``part`` rows, read in order by a single task.

    Hadoop's pass-through codec preserves the raw bytes and makes the file non-splittable. An input
    split could start inside a payload that looks like records, and Hadoop's own gzip reader would
    fail the whole job on any corrupt data.
    """
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": extension,
        # The same setting, as named in the shaded Hadoop client bundled with Spark.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
        "encoding": "ISO-8859-1",
    }
    reader = spark.read.options(**passthrough_options, pathGlobFilter=f"*{extension}")
    parts = reader.text(path, lineSep=separator.decode("latin-1"))
    return parts.selectExpr(
        "xxhash64(_metadata.file_path) AS file", "binary(value) AS part"
    )


def _parse_partitions(
    df: DataFrame, parse: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]
) -> DataFrame:
    """Apply ``parse`` to each partition of ``df`` and return the records as a DataFrame."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in parse(batches):
            buffer.append(record)
            n_bytes += _ROW_BYTES + len(record.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORDS)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS)

    records = df.mapInArrow(parse_batches, from_arrow_schema(_RECORDS))
    return records.withColumn("fetched_at", col("fetched_at").try_cast("timestamp_ntz"))


def _parse_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for content in batch[0]:
            yield from _parse_archive(iter([content.as_py() or b""]))


def _parse_files(separator: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (
        zip(batch["file"].to_pylist(), batch["part"], strict=True) for batch in batches
    )
    for _, file_rows in groupby(chain.from_iterable(rows), itemgetter(0)):
        yield from _parse_archive(
            _restore_separators((part.as_py() for _, part in file_rows), separator)
        )


def _restore_separators(parts: Iterable[bytes], separator: bytes) -> Iterator[bytes]:
    """Prepend ``separator`` to every part except the first, and drop empty chunks."""
    return filter(
        None, (separator + part if i else part for i, part in enumerate(parts))
    )


def _parse_archive(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse the records from the consecutive ``chunks`` of one archive."""
    first_chunk = next(chunks, b"")
    chunks = chain([first_chunk], chunks)
    if first_chunk.startswith(_GZIP_MAGIC):
        split_chunks = (
            _restore_separators(chunk.split(_GZIP_MEMBER), _GZIP_MEMBER)
            for chunk in chunks
        )
        chunks = _inflate(chain.from_iterable(split_chunks))
    for is_corrupt, group in groupby(chunks, lambda chunk: chunk is None):
        if is_corrupt:
            yield {"error": "damaged compression"}
        else:
            yield from _parse_uncompressed_records(
                io.BufferedReader(_ChunkStream(group))
            )


def _inflate(chunks: Iterator[bytes]) -> Iterator[bytes | None]:
    """Decompress gzip members, yielding ``None`` for corrupt data. Each must start a new chunk.

    Up to one batch of output is buffered until its checksum is verified. On failure, the extra
    chunks that the member consumed are retried as separate members.
    """
    retry_queue = deque()

    def next_chunk() -> bytes:
        return retry_queue.popleft() if retry_queue else next(chunks, b"")

    while data := next_chunk():
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        consumed = []
        try:
            content = decompressor.decompress(data, _BATCH_BYTES)
            while not decompressor.eof:
                if len(content) >= _BATCH_BYTES:
                    yield content
                    data, content, consumed = decompressor.unconsumed_tail, b"", []
                elif data := next_chunk():
                    consumed.append(data)
                else:
                    raise EOFError
                content += decompressor.decompress(data, _BATCH_BYTES)
        except (EOFError, zlib.error):
            retry_queue.extendleft(reversed(consumed))
            yield None
        else:
            yield content
            if decompressor.unused_data.strip(b"\0"):
                yield None


class _ChunkStream(io.RawIOBase):
    """A readable binary stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        n_bytes = min(len(buffer), len(chunk))
        buffer[:n_bytes], self._rest = chunk[:n_bytes], chunk[n_bytes:]
        return n_bytes


def _parse_uncompressed_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = _parse_record(stream)
            is_resyncing = "error" in record
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"error": "data outside a record"}


def _parse_record(stream: BinaryIO) -> dict:
    """Parse one record from a stream positioned just after the record's version line."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    fields = dict(_parse_header_fields(b"".join(lines).decode(errors="replace")))
    record = {column: fields.get(field) for column, field in _FIELDS.items()}
    content_length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        return record | {"error": "no valid length"}

    # A corrupt Content-Length may be huge, so read incrementally instead of preallocating.
    block = bytearray()
    while part := stream.read(min(int(content_length) - len(block), _BATCH_BYTES)):
        block += part
    if len(block) < int(content_length):
        record["error"] = "cut off"
    if not (status := _STATUS_LINE.match(block)):
        return record | {"payload": block}
    blank_line = _BLANK_LINE.search(block)
    header_end, body_start = (
        blank_line.span() if blank_line else (len(block), len(block))
    )
    headers = _parse_header_fields(block[status.end() : header_end].decode("latin-1"))
    return record | {
        "status": int(status[1]),
        "headers": headers,
        "payload": block[body_start:],
    }


def _parse_header_fields(header_text: str) -> list[tuple[str, str]]:
    if "\n " in header_text or "\n\t" in header_text:
        header_text = _FOLD.sub(" ", header_text)
    parts = (line.partition(":") for line in header_text.split("\n"))
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in parts
        if colon
    ]
