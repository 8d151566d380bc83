"""Shared helpers for the ARC and WARC readers, which take one file per row and emit its records in batches."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import Any, BinaryIO, Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = re.compile(b"\x1f\x8b")
_PADDING = re.compile(b"\0*")
# Deflate's maximum compression ratio is about 1000:1, which bounds the decompressed size of each chunk.
_COMPRESSED_CHUNK_BYTES = 2**14
_BATCH_BYTES = 4 * 2**20
_RECORD_OVERHEAD = 1024
_HEADERS_END = re.compile(rb"\n\r?\n")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Load each file's ``path`` and ``content``. Tasks hold the raw file in memory and decompress it incrementally."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_files(
    files: DataFrame, parser: Callable[[BinaryIO], Iterator[Record]], fields_ddl: str
) -> DataFrame:
    """Parse plain or gzipped files into one row per record.

    The output columns are ``archive``, those in ``fields_ddl``, ``http_headers``, ``payload`` and ``fault``.

    Null and empty files produce no records. Gzip members that are truncated or fail their checksum produce one row
    with a ``fault`` and are excluded from offsets; parsing resumes at the next valid member. If a file is only
    truncated at the end, the records before that point are kept, even if it has a single member.
    """
    schema = StructType.fromDDL(
        f"archive string, {fields_ddl}, http_headers binary, payload binary, fault string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_file(path: str, content: bytes) -> Iterator[Record]:
        records = (
            _iter_gzip_records(content, parser)
            if _GZIP_MAGIC.match(content)
            else parser(io.BytesIO(content))
        )
        return (record | {"archive": path} for record in records)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for record in parse_file(path.as_py(), content.as_py() or b""):
                    buffer.append(record)
                    buffer_bytes += len(record.get("payload") or b"") + _RECORD_OVERHEAD
                    if buffer_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return files.select("path", "content").mapInArrow(parse_batches, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that an incorrect length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> Record:
    """Split a response into ``http_headers`` (including the blank line) and ``payload``. Non-HTTP data is all payload."""
    if not block.startswith(b"HTTP/"):
        return {"payload": block}
    end = match.end() if (match := _HEADERS_END.search(block)) else len(block)
    return {"http_headers": block[:end], "payload": block[end:]}


def _iter_gzip_records(
    content: bytes, parser: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    """Yield records from each run of valid gzip members, verifying them first to avoid emitting corrupt payloads."""
    run_start = offset = 0
    while run_start < len(content):
        run_end, member_offsets = run_start, [(offset, 0)]
        while (member := _verify_gzip_member(content, run_end)).state == "sound":
            run_end, offset = member.end, offset + member.size
            member_offsets.append((offset, run_end - run_start))
        starts = (match.start() for match in _GZIP_MAGIC.finditer(content, run_end + 1))
        next_start = next(
            (
                start
                for start in starts
                if _verify_gzip_member(content, start).state == "sound"
            ),
            len(content),
        )
        is_truncated = member.state == "cut" and next_start == len(content)
        yield from parser(
            _GzipMemberStream(
                content[run_start : next_start if is_truncated else run_end],
                member_offsets,
            )
        )
        if run_end < len(content):
            yield {"offset": offset, "fault": "damaged compression"}
        run_start = next_start


class _GzipMember(NamedTuple):
    state: Literal["sound", "cut", "corrupt"]
    end: int = 0
    size: int = 0


def _verify_gzip_member(content: bytes, start: int) -> _GzipMember:
    """Return the state of the gzip member at ``start`` and, if it is valid, its end offset and decompressed size."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    end = start
    size = 0
    while not decompressor.eof:
        if not (chunk := content[end : end + _COMPRESSED_CHUNK_BYTES]):
            return _GzipMember("cut")
        try:
            size += len(decompressor.decompress(chunk))
        except zlib.error:
            return _GzipMember("corrupt")
        end += len(chunk)
    return _GzipMember(
        "sound",
        _PADDING.match(content, end - len(decompressor.unused_data)).end(),
        size,
    )


class _GzipMemberStream(io.BufferedIOBase):
    """A seekable stream over gzip members that treats truncation as EOF.

    ``member_offsets`` holds each member's (uncompressed, compressed) start offsets. Seeking backwards therefore
    decompresses only one member again, whereas ``GzipFile`` would restart from the first.
    """

    def __init__(self, compressed: bytes, member_offsets: list[tuple[int, int]]):
        self._packed = io.BytesIO(compressed)
        self._entries = member_offsets
        self.seek(member_offsets[0][0])

    def seek(self, offset: int) -> int:
        self._base, start = self._entries[
            bisect_right(self._entries, offset, key=itemgetter(0)) - 1
        ]
        self._packed.seek(start)
        self._file = gzip.GzipFile(fileobj=self._packed)
        return self._base + self._file.seek(offset - self._base)

    def tell(self) -> int:
        return self._base + self._file.tell()

    def read(self, size: int = -1) -> bytes:
        return self._unless_cut(self._file.read, size)

    def readline(self, size: int = -1) -> bytes:
        return self._unless_cut(self._file.readline, size)

    @staticmethod
    def _unless_cut(read: Callable[[int], bytes], size: int) -> bytes:
        try:
            return read(size)
        except (EOFError, gzip.BadGzipFile):
            return b""
