"""Tests for ARC parsing and WARC round trips. All archives, valid and corrupt, are synthetic."""

import gzip
import re
import uuid
import zlib
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, nullif, right, substring_index

from tallyhouse.llm.arc import parse_arc
from tallyhouse.llm.archive_files import read_files
from tallyhouse.llm.warc import convert_arc, parse_warc, build_payload_index
from tests.helpers import collect_multiset, make_df, collect_tuples
from tests.llm.helpers import with_colliding_columns

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Invalid UTF-8 bytes, and lines that look like the start of an ARC or WARC record.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x.example/ 192.0.2.9 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def record(url, block, version=1, date="19961104142103", mime="text/html", length=None):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {mime}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version=1):
    return record(
        "filedesc://old.arc",
        f"{version} 0 Example\nURL IP-address\n".encode(),
        version,
        mime="text/plain",
    )


def files(spark, *contents):
    return make_df(
        spark,
        "path string, content binary",
        [(f"in/{i}.arc", data) for i, data in enumerate(contents)],
    )


def read_archive_records(warc_dir):
    """Yield each record's headers and block without using the parser under test. Each must be a separate gzip member."""
    for path in sorted(warc_dir.glob("*.warc.gz")):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            raw_headers, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
            assert decompressor.eof
            data = decompressor.unused_data
            if raw_headers:
                version, *lines = raw_headers.decode().split("\r\n")
                headers = dict(line.split(": ", 1) for line in lines)
                assert (
                    version == "WARC/1.1"
                    and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
                )
                assert (
                    headers["WARC-Block-Digest"]
                    == f"sha256:{sha256(body[:-4]).hexdigest()}"
                )
                yield headers, body[:-4]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("version", [1, 2])
def test_parses_arc_v1_and_v2_plain_or_gzipped(spark, version, pack):
    records = [
        description(version),
        record(
            "http://a.example/x y",
            HTTP + EDGE_CASE_PAYLOAD,
            version,
            mime="text/html; charset=x",
        ),
        record("dns:a.example", b"", version, mime="-"),
    ]
    parsed_df = parse_arc(files(spark, b"".join(map(pack, records)))).filter(
        "offset > 0"
    )
    status = "200" if version == 2 else None
    assert collect_tuples(
        parsed_df,
        "offset",
        "version",
        "url",
        "mime",
        "status",
        "http_headers",
        "payload",
        "fault",
    ) == [
        (
            len(records[0]),
            version,
            "http://a.example/x y",
            "text/html; charset=x",
            status,
            HTTP,
            EDGE_CASE_PAYLOAD,
            None,
        ),
        (
            len(records[0] + records[1]),
            version,
            "dns:a.example",
            None,
            status,
            None,
            b"",
            None,
        ),
    ]


def test_corrupt_records_do_not_affect_valid_records(spark):
    valid_records = [record(f"http://a.example/{i}", HTTP + b"text") for i in range(5)]
    too_short, too_long, huge_length = (
        record("http://bad.example/", b"one\ntwo", length=size)
        for size in (2, 30, 10**17)
    )
    corrupt_file = b"".join(
        map(
            bytes.__add__,
            valid_records,
            [b"\xff junk\nmore\n", too_short, too_long, huge_length, b""],
        )
    )
    truncated_file = (
        gzip.compress(valid_records[0]) + gzip.compress(valid_records[1])[:30]
    )
    parsed_df = parse_arc(
        files(spark, corrupt_file, truncated_file, None, b"").coalesce(1)
    )
    assert [row.fault or row.url[-1] for row in parsed_df.collect()] == [
        *(
            "0",
            "unreadable header line",
            "1",
            "wrong length",
            "2",
            "wrong length",
            "3",
            "wrong length",
            "4",
        ),
        *("0", "damaged compression"),
    ]


def test_corrupt_gzip_member_does_not_affect_other_records(spark):
    valid_records = [record(f"http://a.example/{i}", HTTP + b"text") for i in range(7)]
    members = [
        gzip.compress(arc_record, compresslevel=0) for arc_record in valid_records
    ]
    members[1] = members[1].replace(b"\ntext", b"\ntest")
    members[3] = members[3][:40]
    members[4] += bytes(9)
    members[6] = members[6].replace(b"\ntext", b"\ntest")
    rows = parse_arc(files(spark, b"".join(members))).collect()
    gzip_error = "damaged compression"
    assert [row.fault or row.url[-1] for row in rows] == [
        "0",
        gzip_error,
        "2",
        gzip_error,
        "4",
        "5",
        gzip_error,
    ]
    assert [(row.offset, row.payload) for row in rows if not row.fault] == [
        (i * len(valid_records[0]), b"text") for i in range(4)
    ]


def test_truncated_gzip_member_preserves_earlier_records(spark):
    valid_records = [record(f"http://a.example/{i}", HTTP + b"text") for i in range(3)]
    too_long = record("http://bad.example/", b"one", length=10**6)
    truncated_file = gzip.compress(too_long + b"".join(valid_records), compresslevel=0)[
        :-12
    ]
    results = [
        row.fault or row.url[-1]
        for row in parse_arc(files(spark, truncated_file)).collect()
    ]
    assert results == ["wrong length", "0", "1", "wrong length", "damaged compression"]


def test_conversion_writes_valid_headers_and_preserves_blocks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.arc").write_bytes(
        description()
        + record(
            "http://a.example/later", HTTP + EDGE_CASE_PAYLOAD, date="20020202020202"
        )
        + record("http://a.example/x y", HTTP + EDGE_CASE_PAYLOAD, date="200101010101")
        + record(
            "ftp://a.example/file",
            EDGE_CASE_PAYLOAD,
            date="19961399000000",
            mime="image/gif",
        )
        + b"junk\n"
    )
    for dir_name in ("out", "again"):
        errors_df = convert_arc(
            read_files(spark, str(tmp_path / "in")), str(tmp_path / dir_name)
        )
    assert collect_tuples(errors_df, "fault") == [("unreadable header line",)]

    records_by_type = {
        headers["WARC-Type"]: (headers, block)
        for headers, block in read_archive_records(tmp_path / "out")
    }
    assert records_by_type == {
        headers["WARC-Type"]: (headers, block)
        for headers, block in read_archive_records(tmp_path / "again")
    }
    assert {
        warc_type: (headers["WARC-Date"], headers["Content-Type"], block)
        for warc_type, (headers, block) in records_by_type.items()
    } == {
        "warcinfo": (
            "1996-11-04T14:21:03Z",
            "text/plain",
            b"1 0 Example\nURL IP-address\n",
        ),
        "revisit": ("2002-02-02T02:02:02Z", "application/http;msgtype=response", HTTP),
        "response": (
            "2001-01-01T01:01:00Z",
            "application/http;msgtype=response",
            HTTP + EDGE_CASE_PAYLOAD,
        ),
        "resource": ("1970-01-01T00:00:00Z", "image/gif", EDGE_CASE_PAYLOAD),
    }
    record_ids = {
        uuid.UUID(re.fullmatch("<(urn:uuid:.*)>", headers["WARC-Record-ID"])[1])
        for headers, _ in records_by_type.values()
    }
    assert [record_id.version for record_id in record_ids] == [8] * 4
    response = records_by_type["response"][0]
    revisit = records_by_type["revisit"][0]
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://a.example/x%20y"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == f"sha256:{sha256(EDGE_CASE_PAYLOAD).hexdigest()}"
    )


def test_round_trips_empty_small_duplicate_and_large_payloads(
    spark, tmp_path, no_broadcasts
):
    payloads = [b"", b"", b"s" * 99, b"s" * 99, b"h" * (17 * 2**20), *[b"c" * 100] * 30]
    archives = [
        record(f"http://a.example/{i}", HTTP + payload)
        for i, payload in enumerate(payloads)
    ]
    record_number = substring_index("url", "/", -1).cast("int")
    output_dir = tmp_path / "out"
    descending_rank_with_null = nullif(-record_number, lit(-34))
    convert_arc(
        with_colliding_columns(files(spark, *archives), "payload"),
        str(output_dir),
        descending_rank_with_null,
    )
    assert len(list(read_archive_records(output_dir))) == len(payloads)
    assert sorted(
        collect_tuples(
            build_payload_index(
                parse_warc(read_files(spark, str(output_dir))), record_number
            )
        )
    ) == [
        (
            i,
            "revisit" if original_label else "response",
            len(payload),
            sha256(payload).hexdigest(),
            original_label,
        )
        for i, payload in enumerate(payloads)
        for original_label in [33 if 5 <= i != 33 else None]
    ]


def test_handles_tied_dates_and_duplicate_input_files(spark, tmp_path):
    file_df = files(
        spark,
        record("http://a.example/1", HTTP + EDGE_CASE_PAYLOAD)
        + record("http://a.example/2", HTTP + EDGE_CASE_PAYLOAD),
    )
    convert_arc(file_df.union(file_df), str(tmp_path / "out"), file_bytes=1)
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) == 4
    index_df = build_payload_index(
        parse_warc(read_files(spark, str(tmp_path / "out"))), right("url", lit(1))
    )
    assert collect_multiset(index_df, "label", "original_label") == {
        ("1", None): 2,
        ("2", "1"): 2,
    }


def test_warc_parsing_continues_after_corrupt_records(spark):
    valid_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    content = (
        b"junk\n"
        + valid_record
        + valid_record.replace(b": 2", b": 9")
        + valid_record.replace(b": 2", b": x")
        + valid_record
    )
    results = [
        row.fault or row.payload for row in parse_warc(files(spark, content)).collect()
    ]
    assert results == [
        "no record starts here",
        b"ok",
        "wrong length",
        "wrong length",
        b"ok",
    ]


def test_handles_empty_input(spark, tmp_path):
    assert collect_tuples(convert_arc(files(spark), str(tmp_path / "out"))) == []
    assert (
        collect_tuples(
            build_payload_index(
                parse_warc(read_files(spark, str(tmp_path / "out"))), col("url")
            )
        )
        == []
    )
