"""Read and write WARC files (ISO 28500). Each record is a row with a text ``header`` and a binary ``block``."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import repeat
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
)
from pyspark.sql.types import StructType

from marketframe.operators.partitioning import get_target_parallelism
from marketframe.storage.folders import list_names, make_folder, qualify_path
from marketframe.storage.outputs import write_table

WARC_FILE_GLOB = "*.warc{,.gz}"

RECORD_SCHEMA = (
    "warc_file string, warc_offset bigint, header string, block binary, problem string"
)
_RECORD_ARROW_TYPE = pa.struct(
    {
        "warc_file": pa.string(),
        "warc_offset": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)
_INDEX_SCHEMA = "block_digest string, block_length bigint, warc_file string, warc_offset bigint, warc_length bigint"

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/"
_READ_BYTES, _CHUNK_BYTES = 4 << 20, 16 << 10
_MAX_HEADER_BYTES = 1 << 20
_MAX_BLOCK_BYTES = 1 << 30
_BATCH_BYTES = 4 << 20


def get_header_field(header: Column | str, name: str) -> Column:
    """Return the first value of a header field, matched case-insensitively, or null if it is missing."""
    line = regexp_extract(
        concat(lit("\n"), header), rf"\n(?i:{re.escape(name)})(:[^\r\n]*)", 1
    )
    return btrim(get(split(line, ":", 2), 1), lit(" \t"))


def format_header_lines(fields: Mapping[str, Column]) -> Column:
    """Format non-null fields as header lines, replacing line breaks in values with spaces."""

    def replace_newlines(value: Column) -> Column:
        return replace(replace(value, lit("\r"), lit(" ")), lit("\n"), lit(" "))

    return concat_ws(
        "\r\n",
        *(
            concat(lit(f"{name}: "), replace_newlines(value))
            for name, value in fields.items()
        ),
    )


def compute_digest(content: bytes, algorithm: str = "sha1") -> str:
    """Compute a digest in the ``algorithm:BASE32`` format used by WARC headers."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not percent-encoded, to a PyArrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )


def _inflate(chunks: Iterable[bytes], start: int) -> Iterator[tuple[int, bytes]]:
    """Decompress gzip members, yielding ``(member file offset, data)``. Each member starts with an empty chunk."""
    decompressor = None
    member_offset = start
    chunk_end = start
    for chunk in chunks:
        chunk_end += len(chunk)
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                member_offset = chunk_end - len(chunk)
                yield member_offset, b""
            yield member_offset, decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("file ends inside a gzip member")


def _pop_record(buffer: bytearray) -> tuple[str, bytes, int] | None:
    """Remove the first record from ``buffer`` and return ``(header, block, size)``, or None if it is incomplete."""
    if not _RECORD_START.startswith(buffer[: len(_RECORD_START)]):
        raise ValueError("no record starts here")
    header_end = buffer.find(_BLANK_LINE, 0, _MAX_HEADER_BYTES)
    if header_end < 0 and len(buffer) < _MAX_HEADER_BYTES:
        return None
    header = bytes(buffer[: max(header_end, 0)])
    if not (length_match := _CONTENT_LENGTH.search(header)):
        raise ValueError("record without Content-Length")
    if int(length_match[1]) > _MAX_BLOCK_BYTES:
        raise ValueError("record too large for a row")
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(length_match[1])
    if len(buffer) < block_end + len(_BLANK_LINE):
        return None
    if not buffer.startswith(_BLANK_LINE, block_end):
        raise ValueError("record does not end at its Content-Length")
    block = bytes(buffer[block_start:block_end])
    del buffer[: block_end + len(_BLANK_LINE)]
    return (
        header.partition(b"\r\n")[2].decode(errors="replace"),
        block,
        block_end + len(_BLANK_LINE),
    )


def _find_marker(file: pa.NativeFile, marker: bytes, start: int) -> int | None:
    """Return the offset of the first ``marker`` at or after ``start``, or None if it is not found."""
    for offset in range(start, file.size(), _READ_BYTES):
        if (index := file.read_at(_READ_BYTES + len(marker), offset).find(marker)) >= 0:
            return offset + index
    return None


def _read_chunks(file: pa.NativeFile, start: int) -> Iterator[bytes]:
    """Read a file from ``start`` in large buffers and yield small chunks.

    Large reads are efficient on object stores; small chunks limit the data copied at the end of each gzip member.
    """
    for offset in range(start, file.size(), _READ_BYTES):
        buffer = file.read_at(_READ_BYTES, offset)
        yield from (
            buffer[i : i + _CHUNK_BYTES] for i in range(0, len(buffer), _CHUNK_BYTES)
        )


def _read_until_corrupt(
    file: pa.NativeFile, offset: int, is_gzip: bool
) -> Iterator[tuple]:
    """Yield ``(offset, header, block, problem)`` per record from ``offset``, stopping after the first error row."""
    chunks = _read_chunks(file, offset)
    buffer = bytearray()
    try:
        for member_offset, chunk in (
            _inflate(chunks, offset) if is_gzip else zip(repeat(None), chunks)
        ):
            if is_gzip and not buffer:
                offset = member_offset
            buffer += chunk
            while buffer and (record := _pop_record(buffer)):
                header, block, size = record
                yield offset, header, block, None
                offset = member_offset if is_gzip else offset + size
        if buffer:
            raise ValueError("file ends inside a record")
    except (ValueError, zlib.error) as error:
        yield offset, None, None, str(error)


def _read_file_records(path: str) -> Iterator[tuple]:
    """Yield all rows of a file, recovering from corruption by trying each subsequent record start marker."""
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        is_gzip = file.read(len(_GZIP_START)) == _GZIP_START
        start, in_corrupt_region = 0, False
        while start is not None:
            rows, start = _read_until_corrupt(file, start, is_gzip), None
            for offset, header, block, error in rows:
                if error:
                    start = _find_marker(
                        file, _GZIP_START if is_gzip else _RECORD_START, offset + 1
                    )
                if not (error and in_corrupt_region):
                    yield path, offset, header, block, error
                in_corrupt_region = bool(error)


def records_in_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the files in ``list_warc_files`` batches and yield ``RECORD_SCHEMA`` batches. Runs on executors."""
    rows, batch_bytes = [], 0
    for row in (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in _read_file_records(path)
    ):
        rows.append(row)
        batch_bytes += len(row[2] or "") + len(row[3] or "")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_ARROW_TYPE))
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_ARROW_TYPE))


def list_warc_files(
    spark: SparkSession, folder: str, pattern: str = WARC_FILE_GLOB
) -> DataFrame:
    """Recursively list the ``path`` of each matching file under a folder, partitioned round-robin."""
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return (
        listing.select("path")
        .repartition(get_target_parallelism(spark))
        .sortWithinPartitions("path")
    )


def read_warc(
    spark: SparkSession, folder: str, pattern: str = WARC_FILE_GLOB
) -> DataFrame:
    """Read matching plain or gzipped files under a folder as ``RECORD_SCHEMA`` rows, streaming them in parallel.

    ``warc_offset`` is the file offset of the record, or of the gzip member in which it starts. Each corrupt region
    produces one row with ``problem`` set, and reading resumes at the next valid record.
    """
    return list_warc_files(spark, folder, pattern).mapInArrow(
        records_in_files, RECORD_SCHEMA
    )


class _Archive:
    """Writer for a single WARC file.

    Writes to a temporary path and renames it on success, so a retried task overwrites the file without duplicating it.
    """

    def __init__(self, folder: str, name: str, level: int):
        self._path = f"{folder}/{name}"
        self._level = level
        self._file_system, fs_path = _resolve_filesystem(folder)
        self._draft = f"{fs_path}/_{uuid.uuid4().hex}.draft"
        self._final = f"{fs_path}/{name}"
        self._stream = self._file_system.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._size = 0

    def __enter__(self) -> "_Archive":
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if not exc_type:
            self._file_system.move(self._draft, self._final)

    def describe(self, first_header: str) -> None:
        """Write the leading ``warcinfo`` record, derived deterministically from the file name and ``first_header``."""
        name = self._path.rpartition("/")[2]
        date_match = re.search(r"(?im)^WARC-Date:[ \t]*(\S+)", first_header)
        fields = (
            "WARC-Type: warcinfo",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name + first_header)}>",
            f"WARC-Date: {date_match[1] if date_match else '1970-01-01T00:00:00Z'}",
            f"WARC-Filename: {name}",
            "Content-Type: application/warc-fields",
        )
        self.append(
            "\r\n".join(fields),
            b"software: marketframe\r\nformat: WARC File Format 1.1\r\n",
        )

    def append(self, header: str, block: bytes) -> tuple:
        digest = compute_digest(block)
        header_bytes = f"WARC/1.1\r\n{header}\r\nWARC-Block-Digest: {digest}\r\nContent-Length: {len(block)}".encode()
        member = zlib.compress(
            _BLANK_LINE.join([header_bytes, block, b""]), self._level, _GZIP_WBITS
        )
        self._stream.write(member)
        self._size += len(member)
        return digest, len(block), self._path, self._size - len(member), len(member)


def write_warc(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write rows with a ``header``, a ``block`` and a file ``suffix`` such as ``warc.gz`` to a new folder.

    Each task writes one file per suffix, with one gzip member per record, and sets each record's length and block
    digest. Null blocks are written as empty, and rows without a header produce no record. Returns an index, saved to
    ``folder/_index``, with the remaining input columns and each record's digest, length and location for random access.
    """
    spark = records.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    folder = qualify_path(spark, folder)
    index_schema = StructType.fromDDL(_INDEX_SCHEMA)
    passthrough_schema = records.drop(
        "header", "block", "suffix", *index_schema.names
    ).schema

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writers: dict[str, _Archive] = {}
        with ExitStack() as open_files:
            for batch in batches:
                index_rows = []
                for suffix, header, block in zip(
                    *(batch[name].to_pylist() for name in ("suffix", "header", "block"))
                ):
                    if header and suffix not in writers:
                        name = f"part-{TaskContext.get().partitionId():05d}.{suffix}"
                        writers[suffix] = open_files.enter_context(
                            _Archive(folder, name, compression_level)
                        )
                        writers[suffix].describe(header)
                    index_rows.append(
                        writers[suffix].append(header, block or b"")
                        if header
                        else (None,) * len(index_schema)
                    )
                index_types = (
                    pa.string(),
                    pa.int64(),
                    pa.string(),
                    pa.int64(),
                    pa.int64(),
                )
                columns = [
                    *batch.select(passthrough_schema.names).columns,
                    *map(pa.array, zip(*index_rows), index_types),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_schema.names, *index_schema.names]
                )

    computed_fields_pattern = r"(?i)\r\n(?:Content-Length|WARC-Block-Digest):[^\r\n]*"
    header = substr(
        regexp_replace(concat(lit("\r\n"), "header"), computed_fields_pattern, ""),
        lit(3),
    )
    normalized = records.withColumns(
        {"header": header, "suffix": coalesce("suffix", lit("warc.gz"))}
    )
    return write_table(
        normalized.mapInArrow(
            write_partition, StructType([*passthrough_schema, *index_schema])
        ),
        f"{folder}/_index",
    )
