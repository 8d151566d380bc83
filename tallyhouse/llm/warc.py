"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files.

ARC has no record IDs, record types or digests, and its dates have no time zone. These are derived with native Spark
expressions from each record's content and location only, so reruns and task retries produce identical records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rpad,
    sha2,
    struct,
    substring_index,
    when,
)

from tallyhouse.filesystem import Folder
from tallyhouse.llm.arc import DESCRIPTION_SCHEME, parse_arc
from tallyhouse.llm.archive_files import (
    GZIP_WBITS,
    Record,
    parse_files,
    read_up_to,
    split_http_response,
)
from tallyhouse.llm.buffers import slice_texts
from tallyhouse.operators.joins import first_per_key, lookup_join
from tallyhouse.operators.staging import run_in_parallel, stage

MIN_REVISIT_BYTES = 100
FILE_BYTES = 128 * 2**20
# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = (
    "offset long, record_type string, record_id string, date string, url string, refers_to string, "
    "declared_digest string, warc_headers string"
)
_NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_BYTES_PER_CHUNK = 4 * 2**20
_MAX_CONCURRENT_RENAMES = 32


def convert_arc(
    files: DataFrame,
    path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Convert ARC ``files`` to WARC in the new directory ``path``, and return the locations of corrupt records.

    A file's description becomes a ``warcinfo`` record, an HTTP response a ``response``, and anything else a
    ``resource``. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with
    the lowest ``precedence`` is stored in full, and the rest become ``revisit`` records that refer to it.
    ``precedence`` is an expression over the ``parse_arc`` columns and defaults to the date. Nulls sort last, and ties
    are broken by archive and offset.

    Invalid dates become 1970-01-01. Empty payloads are kept and large ones are not truncated. If a file is listed
    twice, its records are written twice with the same IDs. Null and empty files are skipped, extra columns are
    ignored, and empty input produces an empty directory.

    The input is read twice so that only digests need to be staged. Each output file holds about ``file_bytes`` before
    compression, with one gzip member per record. Spark commits the output, so failed tasks leave no partial files.
    """
    records = _add_warc_metadata(parse_arc(files), min_revisit_bytes)
    order = col("warc_date") if precedence is None else precedence
    rank = struct(
        order.isNull().alias("unranked"), order.alias("order"), "archive", "offset"
    )
    origin = struct(rank.alias("rank"), "record_id", "target", "warc_date").alias(
        "origin"
    )
    digest_index = stage(
        records.select("shared_digest", origin, "record_bytes", "fault")
    )

    by_digest = digest_index.dropna(subset="shared_digest").groupBy("shared_digest")
    originals = by_digest.agg(
        F.min("origin").alias("origin"), count("*").alias("copies")
    ).filter("copies > 1")
    # Records that cannot be revisits use their own ID as the join key, to avoid skew on the null key.
    keyed = records.filter("fault IS NULL").withColumn(
        "shared_digest", coalesce("shared_digest", "record_id")
    )
    joined = lookup_join(keyed, stage(originals), ["shared_digest"])

    mean_bytes = digest_index.agg(avg("record_bytes")).first()[0] or 1
    write_records(
        joined.select(_serialize_record().alias("record")),
        path,
        max(1, round(file_bytes / mean_bytes)),
    )
    return digest_index.dropna(subset="fault").select(
        "origin.rank.archive", "origin.rank.offset", "fault"
    )


def write_records(records: DataFrame, path: str, records_per_file: int) -> None:
    """Write the binary ``record`` column as ``.warc.gz`` files to a new directory on any Spark-supported storage.

    Spark's text writer passes bytes through unchanged and appends a line separator to each row. A gzip member ends
    with the high byte of its uncompressed size, normally zero, so that byte is stripped and a NUL separator restores
    it. Records of 16 MiB or more may end in a nonzero byte, in which case an empty member is appended first.
    """

    def to_gzip_member(record: bytes) -> bytes:
        compressed = _gzip_compress(record)
        return (compressed + _gzip_compress(b"") if compressed[-1] else compressed)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["record"], _BYTES_PER_CHUNK):
                yield pa.record_batch(
                    [pa.array(map(to_gzip_member, chunk.to_pylist()), pa.binary())],
                    names=["member"],
                )

    members = (
        records.select("record")
        .mapInArrow(compress_batches, "member binary")
        .select(col("member").cast("string"))
    )
    members.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(records.sparkSession, path)
    stems = [
        name.removesuffix(".txt") for name in folder.children() if name.endswith(".txt")
    ]

    def rename_files(worker_id: int) -> None:
        for stem in stems[worker_id::_MAX_CONCURRENT_RENAMES]:
            folder.rename(f"{stem}.txt", f"{stem}.warc.gz")

    worker_ids = range(min(_MAX_CONCURRENT_RENAMES, len(stems)))
    run_in_parallel(
        records.sparkSession,
        *(partial(rename_files, worker_id) for worker_id in worker_ids),
    )


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse WARC ``files`` into one row per record.

    ``files`` must have ``path`` and ``content`` columns, as returned by ``archive_files.read_files``. The output has
    the common header fields, the full ``warc_headers`` text, the ``http_headers`` if present, and the ``payload``. An
    unparseable byte range produces one row with a ``fault``, and parsing resumes at the next record. Null and empty
    files produce no rows.
    """
    return parse_files(files, _iter_records, _RECORD_SCHEMA)


def build_payload_index(records: DataFrame, label: Column) -> DataFrame:
    """Return the payload size and SHA-256 of each capture in the ``parse_warc`` output ``records``.

    ``label`` is an expression that identifies a record. The output columns are ``label``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` and ``original_label``. Size and digest are computed from the payload, not
    read from headers. A revisit gets the values of the record it refers to, or nulls if that record is missing.
    """
    payload_info = struct(
        label.alias("label"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    captures = records.filter(
        col("record_type").isin("response", "resource", "revisit")
    )
    index = stage(
        captures.select(
            "record_type", "record_id", "refers_to", payload_info.alias("own")
        )
    )
    is_revisit = col("record_type") == "revisit"
    non_revisits = index.filter(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), col("own").alias("original")
    )
    revisits = lookup_join(
        index.filter(is_revisit),
        first_per_key(originals, ["refers_to"], "original"),
        ["refers_to"],
    )
    resolved_info = when(is_revisit, col("original")).otherwise(col("own"))
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        "own.label",
        "record_type",
        *(
            resolved_info[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        col("original.label").alias("original_label"),
    )


def _add_warc_metadata(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the WARC metadata columns that ARC does not provide."""
    iso_date = regexp_replace(
        rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    valid_date = when(
        iso_date.try_cast("timestamp_ntz").isNotNull(), iso_date
    ).otherwise("1970-01-01T00:00:00")
    record_type = when(col("url").startswith(DESCRIPTION_SCHEME), "warcinfo").when(
        isnull("http_headers"), "resource"
    )
    enriched = records.withColumns(
        {
            "warc_date": concat(valid_date, lit("Z")),
            "record_type": record_type.otherwise("response"),
            "target": replace(
                replace("url", lit(" "), lit("%20")), lit("\r"), lit("%0D")
            ),
            "digest": sha2("payload", 256),
            "record_bytes": octet_length("payload") + 1024,
        }
    )
    can_dedupe = (col("record_type") == "response") & (
        octet_length("payload") >= min_revisit_bytes
    )
    name = concat_ws(
        "\n", substring_index("archive", "/", -1), "offset", "url", "date", "digest"
    )
    return enriched.withColumns(
        {
            "record_id": _uuid_from_name(name),
            "shared_digest": when(can_dedupe, col("digest")),
        }
    )


def _uuid_from_name(name: Column) -> Column:
    """Build a name-based version 8 UUID from the SHA-256 of ``name``."""
    return regexp_replace(
        sha2(name, 256),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _serialize_record() -> Column:
    """Serialize a record to bytes. Requires the WARC metadata columns and ``origin``, set for duplicated payloads."""
    is_revisit = coalesce(col("origin.record_id") != col("record_id"), lit(False))
    is_warcinfo = col("record_type") == "warcinfo"
    full_block = concat(coalesce("http_headers", lit(b"")), "payload")
    block = when(is_revisit, col("http_headers")).otherwise(full_block)
    mime = coalesce(
        nullif(replace("mime", lit("\r")), lit("")), lit("application/octet-stream")
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("warc_date"),
        "WARC-Target-URI": when(~is_warcinfo, col("target")),
        "WARC-IP-Address": when(~is_warcinfo, nullif("ip", lit("0.0.0.0"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("origin.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("origin.target")),
        "WARC-Refers-To-Date": when(is_revisit, col("origin.warc_date")),
        "WARC-Payload-Digest": when(~is_warcinfo, concat(lit("sha256:"), "digest")),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Type": when(isnull("http_headers"), mime).otherwise(
            "application/http;msgtype=response"
        ),
        "Content-Length": octet_length(block).cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
    header_text = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n"))
    return concat(header_text.cast("binary"), block, lit(b"\r\n\r\n"))


def _gzip_compress(data: bytes) -> bytes:
    compressor = zlib.compressobj(1, wbits=GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    needs_resync = False
    while line := stream.readline():
        if line.isspace():
            continue
        record = {"offset": stream.tell() - len(line)}
        if not line.startswith(b"WARC/"):
            if not needs_resync:
                yield record | {"fault": "no record starts here"}
            needs_resync = True
            continue

        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        block_start, header_text = stream.tell(), b"".join(header_lines).decode(
            errors="replace"
        )
        header_parts = (field.partition(":") for field in header_text.split("\n"))
        headers = {name.lower(): value.strip() for name, _, value in header_parts}
        raw_length = headers.get("content-length", "")
        length = (
            int(raw_length) if raw_length.isdecimal() and len(raw_length) < 20 else None
        )
        block = read_up_to(stream, length or 0)
        needs_resync = len(block) != length or stream.read(4) not in (b"\r\n\r\n", b"")
        if needs_resync:
            yield record | {"warc_headers": header_text, "fault": "wrong length"}
            stream.seek(block_start)
        else:
            is_http = headers.get("content-type", "").startswith("application/http")
            fields = {
                name: headers.get(header) for name, header in _NAMED_HEADERS.items()
            }
            yield record | fields | {"warc_headers": header_text} | (
                split_http_response(block) if is_http else {"payload": block}
            )
