"""Tests for repair jobs: hand-written cases, failure recovery and idempotency. All personal data is fictional."""

from pyspark.sql.functions import col, count

from tallyhouse.catalog import build_sql_query
from tallyhouse.plans.load import repairs
from tallyhouse.plans.load.cleaning import Dialect
from tallyhouse.schema import FACTS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_data import write_tables
from tests.helpers import (
    assert_matches_sql,
    parse_iso_datetime,
    make_export_rows,
    make_df,
    stopping_at,
    collect_tuples,
)

EXTRA_TIMESTAMP_FORMAT_CASES = {
    "2024-03-01 12:00 AM": "2024-03-01 00:00",
    "2024-03-01 12:30pm": "2024-03-01 12:30",
    " March 1, 2024 1:02:03.5 Pm ": "2024-03-01 13:02:03.500",
    "2024-03-10T02:30Z": "2024-03-10 02:30",
    "2024-03-01T00:15+05:30": "2024-02-29 18:45",
    "2024-03-01 23:00-00:30": "2024-03-01 23:30",
    "2024-03-01 18:00+18:00": "2024-03-01 00:00",
    "7/9/24": "2024-07-09",
    "31.12.75 11:59 PM-01:00": "1976-01-01 00:59",
    "1-2-74T3:04": "2074-01-02 03:04",
    "20240301": "2024-03-01",
    **dict.fromkeys(
        [
            "2024-03-01 0:30 AM",
            "2024-03-01 13:00 PM",
            "2024-03-01 1:00  PM",
            "2024-03-01 PM",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03-01Z",
            "2024-03-01 1:00 Z",
            "2024-03-01 1:00+18:01",
            "2024-03-01 1:00+01:60",
        ]
    ),
    **dict.fromkeys(
        [
            "2/29/23",
            "7/9-24",
            "7/9/245",
            "1-Mar-24",
            "2024-03-01 1:00Z PM",
            "2024-03-01 1:00z",
        ]
    ),
}


def test_extra_timestamp_formats_are_parsed_only_when_enabled(spark):
    input_df = make_df(
        spark, "text string", [(text,) for text in EXTRA_TIMESTAMP_FORMAT_CASES]
    )
    text_col = col("text")
    lenient_dialect = Dialect(
        twelve_hour=True, zone_offsets=True, two_digit_years_from=1975
    )
    assert dict(
        collect_tuples(input_df.select(text_col, lenient_dialect.timestamp(text_col)))
    ) == {
        text: expected and parse_iso_datetime(expected)
        for text, expected in EXTRA_TIMESTAMP_FORMAT_CASES.items()
    }
    stricter_dialects = (
        Dialect(),
        Dialect(twelve_hour=True),
        Dialect(zone_offsets=True),
        Dialect(two_digit_years_from=1900),
    )
    assert input_df.agg(
        *(count(dialect.timestamp(text_col)) for dialect in stricter_dialects)
    ).first() == (1, 4, 5, 3)


def test_reprocess_quarantine_moves_recovered_rows_exactly_once(spark, tmp_path):
    rows = make_export_rows(
        {},
        *[{"balance_event_date": "7/9/24 3:00 PM"}] * 2,
        {"birth_date": "4/5/90", "is_active": "?"},
    )
    data_dir = str(write_tables(tmp_path / "in", {"ledger_export": rows}))
    output_dir = str(tmp_path / "out")
    with stopping_at("quarantine", after_writes=1):
        repairs.reprocess_quarantine(spark, data_dir, output_dir)
    for _ in range(2):
        result_df = repairs.reprocess_quarantine(spark, data_dir, output_dir)
        assert sorted(
            collect_tuples(
                result_df,
                "src_pos",
                "birth_date",
                "balance_event_date",
                "n_unreadable",
                "recovered",
            )
        ) == [
            (
                2,
                parse_iso_datetime("1990-04-05"),
                parse_iso_datetime("2024-07-09 15:00"),
                0,
                True,
            ),
            (
                3,
                parse_iso_datetime("1990-04-05"),
                parse_iso_datetime("2024-07-09 15:00"),
                0,
                True,
            ),
            (
                4,
                parse_iso_datetime("1990-04-05"),
                parse_iso_datetime("2024-03-01"),
                1,
                False,
            ),
        ]
    assert sorted(
        collect_tuples(Table(spark, f"{output_dir}/ledger").read(), "src_pos")
    ) == [(1,), (2,), (3,)]
    quarantine_df = Table(spark, f"{output_dir}/quarantine").read()
    assert collect_tuples(quarantine_df, "src_pos", "birth_date", "problems") == [
        (4, "4/5/90", ["unreadable is_active"])
    ]


def test_fact_deduplication_resumes_after_failure(spark, awkward_dir, tmp_path):
    for table_name in (FACTS.name, "mv_daily_balances"):
        with stopping_at(table_name, after_writes=int(table_name == FACTS.name)):
            repairs.repair_warehouse(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result_df = repairs.repair_warehouse(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            result_df.toArrow(), build_sql_query("repair_warehouse"), awkward_dir
        )
    deleted_facts_sql = f"""SELECT t.*, kept_transaction_id
                  FROM wh_transactions t JOIN ({build_sql_query("repair_warehouse")}) USING (transaction_id)
                  WHERE is_deleted"""
    deletion_log = Warehouse(spark, str(tmp_path)).quarantine("deleted_facts")
    assert_matches_sql(deletion_log.read().toArrow(), deleted_facts_sql, awkward_dir)


def test_transitively_matched_clients_are_merged(spark, tmp_path):
    def make_client(
        client_id,
        name,
        email=None,
        phone=None,
        segment=None,
        birth_date=parse_iso_datetime("1990-04-05"),
    ):
        return client_id, name, birth_date, email, phone, None, None, segment, None

    unmatched_clients = [
        make_client(4, "Ada Lind", "other@example.com"),
        make_client(5, "Bo Ek", "ada@example.com"),
        make_client(6, "Ada Lind", "ada@example.com", birth_date=None),
    ]
    duplicate_clients = [
        make_client(1, "Ada Lind", "ada@example.com"),
        make_client(2, "ADA  LINDH", " Ada@example.com", "555-0101"),
        make_client(3, "Ada Lindhal", phone="(555) 0101", segment="Retail"),
        make_client(7, "ada lindhal", phone="5550101", segment="Private"),
    ]
    tables = {
        "wh_clients": [*duplicate_clients, *unmatched_clients],
        "wh_accounts": [(1, "A", 3, None, None), (2, "B", 4, None, None)],
        "wh_addresses": [(key, key, *[None] * 5) for key in (1, 2)],
        "wh_transactions": [
            (key, None, None, client_id, 1, 1)
            for key, client_id in enumerate([7, 2, 2, None, 99])
        ],
    }
    data_dir = str(write_tables(tmp_path / "in", tables))
    output_dir = str(tmp_path / "out")
    with stopping_at(FACTS.name, after_writes=1):
        repairs.merge_duplicate_clients(spark, data_dir, output_dir)
    for _ in range(2):
        assert sorted(
            collect_tuples(repairs.merge_duplicate_clients(spark, data_dir, output_dir))
        ) == [
            (
                *make_client(1, "Ada Lind", "ada@example.com", "555-0101", "Retail"),
                4,
                1,
                2,
                3,
            ),
            (*unmatched_clients[0], 1, 1, 0, 0),
            (*unmatched_clients[1], 1, 0, 0, 0),
            (*unmatched_clients[2], 1, 0, 0, 0),
        ]
    assert sorted(
        collect_tuples(Table(spark, f"{output_dir}/retired_clients").read())
    ) == [(2, 1), (3, 1), (7, 1)]
    fact_client_ids = collect_tuples(
        Warehouse(spark, output_dir).read(FACTS).orderBy(FACTS.id_column), "client_id"
    )
    assert fact_client_ids == [(1,), (1,), (1,), (None,), (99,)]
