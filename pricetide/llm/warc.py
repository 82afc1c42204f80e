"""Split WARC files (uncompressed or one gzip member per record) into records, resuming after corrupt data."""

import re
import zlib
from collections.abc import Iterator
from itertools import islice
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.llm.archive_bytes import ArchiveReader, open_location
from pricetide.sources.files import qualify_path

MAX_IN_MEMORY_BYTES = 64 * 1024 * 1024

_EXTENT_SCHEMA = (
    "replica string, file string, offset long, length long, sha256 string, is_record boolean, record_id string, "
    "target_uri string"
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[0-9]\.[0-9]{1,3}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len(b"WARC/1.100\r\n")
_FIELD = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)
_MAX_HEADER_BYTES = 64 * 1024
# Deflate's maximum compression ratio is about 1000:1, so this also bounds the decompressed size of each chunk.
_INFLATE_BYTES = 8 * 1024
_ROWS_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 * 1024 * 1024

Fields = dict[bytes, str]


def _parse_header(prefix: bytes) -> tuple[Fields, int] | None:
    """Return the header fields and declared record size, or None if `prefix` does not start with a valid header."""
    header, terminator, _ = prefix.partition(_BLANK_LINE)
    fields = {
        name.lower(): value.decode(errors="replace").strip()
        for name, value in _FIELD.findall(header)
    }
    content_length = fields.get(b"content-length", "")
    is_single_header = [line.start() for line in _VERSION_LINE.finditer(header)] == [0]
    if not (
        terminator and is_single_header and re.fullmatch("[0-9]{1,18}", content_length)
    ):
        return None
    return fields, len(header) + int(content_length) + 2 * len(_BLANK_LINE)


def _read_record(archive: ArchiveReader, offset: int) -> tuple[Fields, int] | None:
    """Return the header fields and end offset of the record at `offset`, or None if there is no complete record."""
    if archive.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        fields, size = _parse_header(
            bytes(archive.read(offset, _MAX_HEADER_BYTES))
        ) or ({}, 0)
        end = offset + size
        is_terminated = (
            fields
            and archive.read(end - len(_BLANK_LINE), len(_BLANK_LINE)) == _BLANK_LINE
        )
        return (fields, end) if is_terminated else None

    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    end = offset
    while not decompressor.eof and (chunk := archive.read(end, _INFLATE_BYTES)):
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            return None
        end += len(chunk)
    header = _parse_header(prefix) if decompressor.eof else None
    return header and (header[0], end - len(decompressor.unused_data))


def iter_extents(archive: ArchiveReader) -> Iterator[tuple[int, int, Fields | None]]:
    """Yield contiguous (start, end, fields) extents covering the file. Corrupt extents run up to the next record."""
    prev_end = search_from = 0
    while (
        start := archive.find(_RECORD_START, search_from, _MAX_RECORD_START_BYTES)
    ) is not None:
        search_from = start + 1
        if record := _read_record(archive, start):
            if prev_end < start:
                yield prev_end, start, None
            yield start, record[1], record[0]
            prev_end = search_from = record[1]
    if prev_end < archive.size:
        yield prev_end, archive.size, None


def read_replica(
    spark: SparkSession,
    folder: str,
    replica: str,
    max_in_memory_bytes: int = MAX_IN_MEMORY_BYTES,
) -> DataFrame:
    """Recursively read the WARC files in `folder`, adding the `replica` name and each relative path as `file`.

    Files up to `max_in_memory_bytes` are loaded into `content`. Larger files get only a `stream_from` path and are
    later streamed in blocks through Arrow's filesystems. Raise the limit for storage that Arrow does not support.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(folder)
    is_small = F.col("length") <= max_in_memory_bytes
    relative_path = F.substr(
        "path", F.lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    )
    id_columns = F.lit(replica).alias("replica"), relative_path.alias("file")
    large_files = files.where(~is_small).select(
        *id_columns, F.col("path").alias("stream_from")
    )
    # Spark assumes an open cost of megabytes per file, so tiny files would get tasks dominated by startup overhead.
    small_file_bytes = files.where(is_small).agg(F.sum("length")).collect()[0][0] or 0
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        ceil(small_file_bytes / _BYTES_PER_TASK),
    )
    small_files = (
        files.where(is_small).select(*id_columns, "content").coalesce(n_partitions)
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def _hash_extents(file: pa.NativeFile) -> Iterator[tuple]:
    with file:
        archive = ArchiveReader(file)
        for start, end, fields in iter_extents(archive):
            identifiers = map(
                (fields or {}).get, (b"warc-record-id", b"warc-target-uri")
            )
            yield start, end - start, archive.sha256(
                start, end
            ), fields is not None, *identifiers


def hash_records(files: DataFrame) -> DataFrame:
    """Return one row per record or corrupt extent in (`replica`, `file`, `content`), with a hash of its stored bytes.

    A file is streamed if its content is null and `stream_from` is set. A task therefore holds one Arrow batch of small
    files or one block of a large file, and never a full decompressed record. Other null or empty content yields no
    rows. A file compressed as a single gzip member counts as one record. Other columns are ignored.
    """
    schema = StructType.fromDDL(_EXTENT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_extent_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for replica, file, content, location in zip(*batch.columns, strict=True):
            is_in_memory = content.is_valid or not location.is_valid
            stream = (
                pa.BufferReader(content.as_buffer() or b"")
                if is_in_memory
                else open_location(location.as_py())
            )
            file_key = replica.as_py(), file.as_py()
            for extent in _hash_extents(stream):
                yield file_key + extent

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(iter_extent_rows, batches):
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
                )

    stream_from = (
        F.col("stream_from") if "stream_from" in files.columns else F.lit(None)
    )
    return files.select(
        "replica", "file", "content", stream_from.cast("string")
    ).mapInArrow(scan_batches, schema)
