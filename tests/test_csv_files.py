"""Tests for CSV ingestion. All file contents, including malformed lines, are synthetic."""

import csv
import gzip
import random
from itertools import groupby

import pytest

from tallyhouse.errors import DataValidationError
from tallyhouse.plans.load.deliveries import (
    DeliveryStore,
    balances_from_lines,
    scan_folder,
    scan_lines,
)
from tallyhouse.schema import EXPORT_COLUMNS
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import (
    MALFORMED,
    read_export,
    read_lines,
    write_export,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Table
from tests.helpers import (
    EXPORT_ROW,
    collect_multiset,
    make_df,
    settings,
    stopping_at,
    collect_tuples,
)

HEADER = ",".join(EXPORT_COLUMNS)


def record(**overrides):
    return ",".join(f'"{value}"' for value in (EXPORT_ROW | overrides).values())


def write_line_files(lines_df, output_dir, file_filter=lambda name: True):
    """Write a DataFrame of lines to one file per file name and return the output directory."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in groupby(sorted(collect_tuples(lines_df)), key=lambda row: row[0]):
        if file_filter(name):
            (output_dir / name).write_bytes(
                "".join(f"{text}\r\n" for _, _, text in rows).encode()
            )
    return str(output_dir)


def test_export_round_trip(spark, awkward_dir, tmp_path):
    export_df = Dataset(spark, awkward_dir).export
    path = str(tmp_path / "an export+%20é")
    write_export(export_df, path)
    result = read_export(spark, path)
    assert len(result.inputFiles()) > 1
    ordered_rows = [
        collect_tuples(df.orderBy("src_pos").fillna(""), *EXPORT_COLUMNS)
        for df in (result, export_df)
    ]
    assert ordered_rows[0] == ordered_rows[1]


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_name_and_flags_truncated_records(
    spark, tmp_path, multiline
):
    reversed_record = ",".join(f'"{value}"' for value in reversed(EXPORT_ROW.values()))
    lines = [
        "\N{BYTE ORDER MARK}" + ",".join([*reversed(EXPORT_COLUMNS), "note"]),
        reversed_record + ",x",
        "",
        "cut,line",
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    first, second = (
        read_export(spark, str(tmp_path / "export.csv"), multiline)
        .orderBy("src_pos")
        .collect()
    )
    assert {name: first[name] for name in EXPORT_COLUMNS} == EXPORT_ROW
    assert (first[MALFORMED], second[MALFORMED].strip()) == (None, "cut,line")


def test_rejects_header_with_missing_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER.replace(",email", "") + "\n")
    with pytest.raises(DataValidationError, match="lacks email"):
        read_export(spark, str(tmp_path))


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = ["x" * (i % 50) for i in range(2000)]
    (tmp_path / "large file+1.csv").write_text("\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\n\nb\n"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = sorted(collect_tuples(read_lines(spark, str(tmp_path))))
    expected = [
        ("large file+1.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert actual == [
        *expected,
        ("packed.csv.gz", 1, "a"),
        ("packed.csv.gz", 2, ""),
        ("packed.csv.gz", 3, "b"),
    ]


def test_reads_large_multiline_file_in_parallel(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    edge_cases = [
        "\n",
        "a\n",
        "\nb",
        "a\r\n\r\nb",
        '"\n"',
        ',\n",',
        "a\rb",
        '"',
        "x\ny\nz",
    ]
    rows = [
        tuple(
            rng.choice(edge_cases) if rng.random() < 0.08 else "v"
            for _ in EXPORT_COLUMNS
        )
        for _ in range(600)
    ]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_MINIMAL).writerows(
            [EXPORT_COLUMNS, *rows[:300]]
        )
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows[300:])

    monkeypatch.setattr(csv_files, "_PAGE_LINES", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert len(read_lines(spark, str(tmp_path)).inputFiles()) > 10
        assert (
            collect_tuples(
                read_export(spark, str(tmp_path)).orderBy("src_pos"), *EXPORT_COLUMNS
            )
            == rows
        )


def test_unbalanced_quotes_do_not_corrupt_adjacent_records(spark, tmp_path):
    lines = [
        HEADER,
        'cut,"',
        record(city="a"),
        'cut too,"',
        record(city="b\nc"),
        'stray"quote',
        record(city="d"),
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    result = read_export(spark, str(tmp_path)).orderBy("src_pos")
    assert [
        city or malformed
        for city, malformed in collect_tuples(result, "city", MALFORMED)
    ] == [
        *('cut,"', "a", 'cut too,"'),
        *("b\nc", 'stray"quote', "d"),
    ]


def test_handles_long_records_and_ambiguous_record_boundaries(spark, tmp_path):
    rows = [
        ("v",) * 9 + (middle,) + ("v",) * 9
        for middle in ("\n", "\n", "x\n" * 150_000, "\n")
    ]
    rows += [("v",) * 18 + ("\n",), ("," * 18 + "\n",) + ("v",) * 18] * 2
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([EXPORT_COLUMNS, *rows])
    assert (
        collect_tuples(
            read_export(spark, str(tmp_path)).orderBy("src_pos"), *EXPORT_COLUMNS
        )
        == rows
    )


def test_distinguishes_same_file_name_in_different_directories(spark, tmp_path):
    for month in ("06", "07"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "export.csv").write_text(
            "\n".join([HEADER, record(city=month), record(city="a\nb")])
        )
    result = read_export(spark, f"{tmp_path}/*/export.csv").orderBy("src_pos")
    assert collect_tuples(result, "city") == [("06",), ("a\nb",), ("07",), ("a\nb",)]


def test_scan_folder_matches_scan_lines(spark, awkward_dir, tmp_path):
    lines_df = Dataset(spark, awkward_dir).export_lines
    folder_table, lines_table = (
        Table(spark, str(tmp_path / name)) for name in ("one", "other")
    )
    assert collect_multiset(
        scan_folder(spark, write_line_files(lines_df, tmp_path / "files"), folder_table)
    ) == collect_multiset(scan_lines(lines_df, lines_table))
    assert collect_multiset(folder_table.read()) == collect_multiset(lines_table.read())
    assert collect_multiset(folder_table.read()) and not collect_multiset(
        folder_table.read()
    ) - collect_multiset(lines_df)


def test_quarantines_invalid_lines_with_location_and_reason(spark, tmp_path):
    lines = [HEADER, record(), record(is_active="maybe"), record()[:-1]]
    lines_df = make_df(
        spark,
        "file_name string, line_no bigint, line_text string",
        [("f", *line) for line in enumerate(lines, 1)],
    )
    assert balances_from_lines(lines_df, str(tmp_path)).count() == 1
    quarantined_df = (
        Table(spark, str(tmp_path / "quarantine")).read().orderBy("line_no")
    )
    assert collect_tuples(
        quarantined_df, "file_name", "line_no", "problems", "is_active", MALFORMED
    ) == [
        ("f", 3, ["unreadable is_active"], "maybe", None),
        ("f", 4, ["malformed"], None, lines[3]),
    ]


def test_loads_files_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path
):
    lines_df = Dataset(spark, awkward_dir).export_lines
    batch_store = DeliveryStore(spark, str(tmp_path / "at_once"))
    batch_store.load(lines_df)

    def load_files(file_filter):
        store = DeliveryStore(spark, str(tmp_path / "piecemeal"))
        store.load_folder(write_line_files(lines_df, tmp_path / "inbox", file_filter))
        return store

    load_files(lambda name: name == "b.csv")
    with stopping_at("manifest"):
        load_files(lambda name: name < "c")
    load_files(lambda name: True)
    incremental_store = load_files(lambda name: True)

    assert collect_multiset(incremental_store.manifest.read()) == collect_multiset(
        batch_store.manifest.read()
    )
    assert collect_multiset(incremental_store.ledger.read()) == collect_multiset(
        batch_store.ledger.read()
    )
    assert collect_multiset(
        incremental_store.quarantine.read().drop("problems")
    ) == collect_multiset(batch_store.quarantine.read().drop("problems"))
    assert (
        incremental_store.manifest.read()
        .filter("n_records != n_malformed + n_unreadable + n_loaded")
        .isEmpty()
    )
