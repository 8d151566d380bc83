"""Read legacy ARC web archives, versions 1 and 2.

An ARC file is a sequence of records. Each has a header line ending in the content length, the content itself, and a
line feed. The first record, whose URL starts with ``filedesc:``, declares the version, which sets the header format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from tallyhouse.llm.archive_files import (
    Record,
    parse_files,
    read_up_to,
    split_http_response,
)

_RECORD_SCHEMA = (
    "offset long, version int, url string, ip string, date string, mime string, "
    "status string, checksum string, location string"
)
# Header patterns for both versions. Old crawlers left spaces in URLs and content types, and truncated dates.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8,17}) (?P<mime>.*?)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+"
)
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(f"{_COMMON_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII),
    2: re.compile(
        f"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII
    ),
}
DESCRIPTION_SCHEME = "filedesc:"


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files into one row per record. Expects ``path`` and ``content``, as from ``archive_files.read_files``.

    Each row has the ``archive``, the uncompressed byte ``offset``, the ``version``, the header fields as strings,
    and the content split into ``http_headers`` (if present) and ``payload``. Fields set to ``-`` become null.

    A byte range that cannot be parsed or decompressed, or a record whose declared length does not end at a line feed,
    produces one row with a ``fault``, and parsing resumes at the next header line. An incorrect length that happens to
    end at a line feed goes undetected. Null and empty files produce no records, records of any length are read in full,
    and duplicate files are parsed each time. Other columns are ignored, and empty input gives empty output.
    """
    return parse_files(files, _iter_records, _RECORD_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    version, needs_resync = None, False
    while line := stream.readline():
        if line.isspace():
            continue
        content_start = stream.tell()
        record = {"offset": content_start - len(line)}
        header = _parse_header(line, version)
        if not header:
            if not needs_resync:
                yield record | {"fault": "unreadable header line"}
            needs_resync = True
            continue

        length = int(header.pop("length"))
        block = read_up_to(stream, length)
        is_filedesc = header["url"].startswith(DESCRIPTION_SCHEME)
        # ARC writers differ on whether a filedesc record's length includes the trailing blank line.
        is_terminated = (is_filedesc and block.endswith(b"\n")) or stream.read(1) in (
            b"\n",
            b"",
        )
        needs_resync = len(block) < length or not is_terminated
        if needs_resync:
            yield record | header | {"fault": "wrong length"}
            stream.seek(content_start)
        else:
            if is_filedesc:
                version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            yield record | header | split_http_response(block)


def _parse_header(line: bytes, version: int | None) -> Record | None:
    """Parse a header line, or return None. Try both versions for a filedesc record or if the version is unknown."""
    try:
        text = line.decode()
    except UnicodeDecodeError:
        text = line.decode("latin-1")
    for candidate_version in (
        (2, 1) if version is None or text.startswith(DESCRIPTION_SCHEME) else (version,)
    ):
        if match := _HEADER_PATTERNS[candidate_version].fullmatch(text):
            fields = {
                name: value
                for name, value in match.groupdict().items()
                if value != "-" or name == "url"
            }
            return fields | {"version": candidate_version}
    return None
