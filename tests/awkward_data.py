"""Small test tables with far more edge cases than real data. All values are synthetic.

Values are sampled from short lists, so ties, duplicates, nulls and unmatched keys are common. One skewed account
holds about a third of the rows, and the text includes deliberately malformed dates, amounts and CSV lines.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tallyhouse import schema
from tallyhouse.functions.text import MISSING_TOKENS
from tests.helpers import make_arrow_table

TABLE_DDL = {
    "ledger_export": schema.EXPORT_DDL,
    "export_lines": "file_name string, line_no bigint, line_text string",
    "wh_clients": schema.CLIENTS.ddl,
    "wh_addresses": schema.ADDRESSES.ddl,
    "wh_accounts": schema.ACCOUNTS.ddl,
    "wh_dates": schema.DATES.ddl,
    "wh_transactions": schema.FACTS.ddl,
    "staged_transactions": schema.FACTS.ddl.replace("transaction_id", "load_pos"),
    "initial_balances": "dim_account_id bigint, initial_balance decimal(18,2), recorded_at timestamp_ntz",
    "exchange_rates": "rate_id bigint, currency_code string, quoted_at timestamp_ntz, eur_per_unit decimal(18,6)",
}

CLIENT_NAMES = [
    "Ada Lind",
    "ada lind",
    "Ada Lind ",
    "Zoë",
    "Zoe\u0308",
    'Bo "B" Ek',
    "Ek, Bo",
    "a\\",
    "line\nbreak",
    "😀",
    "\uffee",
]
ACCOUNT_NUMBERS = ["HOT"] * 4 + ["A-1", "a-1", "A-1 ", "007", "#7", "\ufeffB", "c\r\nd"]
TEXTS = [
    "x",
    "X",
    " x",
    "x\t",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\rb",
    "nul\0",
    " ",
    "na",
    "01067",
    "é" * 10,
    "y" + " " * 300,
]
CURRENCIES = ["EUR", "EUR", "eur", "USD"]
VALID_TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00",
    "3/10/2024 2:30",
    "March 10, 2024T02:30",
    "10.03.2024",
    "13-03-2024 23:59:59.999999",
    " 20240229 ",
    "29 FEB 2024",
    "5/5/2024",
    "1-may-2024 0:00:00.5",
    "2024/11/3 01:30",
    "2023-03-12 02:30",
    "2023-12-31",
    "2014-07-01",
]
INVALID_TIMESTAMP_STRINGS = [
    "02/30/2024",
    "1/2/85",
    "2024-03-01T10:00:00Z",
    "2024-03-01 24:00",
    " NA",
    "2024-03-01\n",
    "1677-12-31",
]
VALID_AMOUNT_STRINGS = [
    "0",
    "-0,004",
    "10,00",
    "10",
    "+1.0",
    "-10,005",
    "1.234,56",
    " -25,5 ",
    "9.999.999.999.999.999,99",
]
INVALID_AMOUNT_STRINGS = [
    "1,2,3",
    "€5",
    "1e3",
    "5,",
    ".",
    "9999999999999999,995",
    "1" * 60,
]
AMOUNTS = [
    "0",
    "10",
    "10",
    "-10",
    "-25.50",
    "0.01",
    "-0.02",
    "1234.56",
    "-9999999999999999.99",
]


def write_tables(output_dir, tables):
    """Write every table in ``TABLE_DDL`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, ddl in TABLE_DDL.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)

    def sample_nullable(values, null_rate=0.12):
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_raw(values, invalid_values=()):
        if invalid_values and rng.random() < 0.02:
            return rng.choice(invalid_values)
        return (
            rng.choice([None, *MISSING_TOKENS])
            if rng.random() < 0.1
            else rng.choice(values)
        )

    def make_export_values():
        overrides = {
            "substring": sample_raw(ACCOUNT_NUMBERS, ["n" * 51]),
            "client_name": sample_raw([*CLIENT_NAMES, "New One", "New Two"]),
            "birth_date": sample_raw(
                ["1678-01-01", "1 January 1678", "12/31/2261"],
                INVALID_TIMESTAMP_STRINGS,
            ),
            "registration_date": sample_raw(
                ["2023-01-01", "1.1.2023"], INVALID_TIMESTAMP_STRINGS
            ),
            "balance_event_date": sample_raw(
                VALID_TIMESTAMP_STRINGS, INVALID_TIMESTAMP_STRINGS
            ),
            "acc_currency_code": sample_raw(CURRENCIES, ["😀" * 10, "😀" * 11]),
            **{
                name: sample_raw(VALID_AMOUNT_STRINGS, INVALID_AMOUNT_STRINGS)
                for name in schema.AMOUNT_COLUMNS
            },
            **{
                name: sample_raw(["true", " TRUE ", "False"], ["yes", "1"])
                for name in ("is_active", "marketing_opt_in")
            },
        }
        return [
            overrides[name] if name in overrides else sample_raw(TEXTS, ["z" * 3000])
            for name in schema.EXPORT_COLUMNS
        ]

    def format_csv_line(values, quoting):
        buffer = io.StringIO()
        single_line_values = [
            (value or "").replace("\n", " ").replace("\r", " ") for value in values
        ]
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            single_line_values
        )
        return buffer.getvalue()

    def make_csv_lines(header, quoting, prefix=""):
        lines = ["", prefix + format_csv_line(header, quoting)]
        for _ in range(60):
            values = dict(zip(schema.EXPORT_COLUMNS, make_export_values(), strict=True))
            line = format_csv_line(
                [values.pop(name, "other") for name in header], quoting
            )
            malformed_lines = [
                "",
                line[:40],
                line + ",surplus",
                line + '"',
                'a"b' + line,
                format_csv_line(header, quoting),
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.2 else line)
        return lines

    def sample_ids(count):
        return rng.sample(range(-20, 5000), count)

    files = {
        "b.csv": make_csv_lines(schema.EXPORT_COLUMNS, csv.QUOTE_MINIMAL),
        "B reversed+.csv": make_csv_lines(
            schema.EXPORT_COLUMNS[::-1], csv.QUOTE_ALL, prefix="\ufeff"
        ),
        "é[1].csv": make_csv_lines(
            ["note", *schema.EXPORT_COLUMNS[:-2], "email"], csv.QUOTE_MINIMAL
        ),
        "broken-header.csv": make_csv_lines(
            schema.EXPORT_COLUMNS, csv.QUOTE_MINIMAL, prefix='"'
        ),
        "header-only.csv": [",".join(schema.EXPORT_COLUMNS)],
        "blank.csv": ["", ""],
    }

    # Timestamps on report boundaries, one microsecond either side of them, and in a daylight-saving gap.
    base_timestamps = [
        datetime(2023, 1, 1),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 7, 1),
        datetime(2023, 10, 3),
    ]
    timestamps = [
        base_timestamp + timedelta(days=days, microseconds=micros)
        for base_timestamp in base_timestamps
        for days in (0, 1, 7, 29, 30, 90)
        for micros in (0, 0, 1, -1)
    ]
    client_ids = sample_ids(24)
    account_ids = sample_ids(30)
    date_ids = sample_ids(120)
    unmatched_ids = [9001, 9002]

    def make_fact_row(key):
        account_id = (
            account_ids[0]
            if rng.random() < 1 / 3
            else sample_nullable(account_ids[:26] + unmatched_ids)
        )
        return (
            key,
            sample_nullable(date_ids + unmatched_ids),
            account_id,
            sample_nullable(client_ids[:20] + unmatched_ids),
            sample_nullable(AMOUNTS),
            sample_nullable(AMOUNTS, 0.3),
        )

    def make_client_row(key):
        email = sample_nullable(
            [
                "",
                " ",
                "É@example.com",
                "é@example.com",
                " A@Example.com",
                "a@example.com",
            ],
            0.4,
        )
        phone = sample_nullable(
            ["n/a", "555-0101", "(555) 0101", "555-0102", "555-0103"], 0.5
        )
        flags = [True, True, False]
        return (
            key,
            sample_nullable(CLIENT_NAMES),
            sample_nullable(base_timestamps[:2]),
            email,
            phone,
            sample_nullable(flags),
            sample_nullable(TEXTS),
            sample_nullable(["", "Retail", "retail"]),
            sample_nullable(flags),
        )

    return {
        "ledger_export": [
            (position, *make_export_values()) for position in sample_ids(400)
        ],
        "export_lines": [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "wh_clients": [make_client_row(key) for key in client_ids],
        "wh_addresses": [
            (
                key,
                sample_nullable(client_ids + unmatched_ids),
                *(sample_nullable(TEXTS) for _ in range(5)),
            )
            for key in sample_ids(40)
        ],
        "wh_accounts": [
            (
                key,
                sample_nullable(ACCOUNT_NUMBERS),
                sample_nullable(client_ids + unmatched_ids),
                sample_nullable([*base_timestamps, datetime(2030, 1, 1)]),
                sample_nullable(CURRENCIES),
            )
            for key in account_ids
        ],
        "wh_dates": [
            (key, sample_nullable(timestamps), *[None] * 6) for key in date_ids
        ],
        "wh_transactions": [make_fact_row(key) for key in sample_ids(300)],
        "staged_transactions": [make_fact_row(key) for key in sample_ids(40)],
        "initial_balances": [
            (
                sample_nullable(account_ids[:12] + unmatched_ids),
                sample_nullable(AMOUNTS),
                sample_nullable(base_timestamps[:2], 0.3),
            )
            for _ in range(40)
        ],
        "exchange_rates": [
            (
                key,
                sample_nullable([*CURRENCIES, " usd ", "USD"]),
                sample_nullable(timestamps[20:70]),
                sample_nullable(["0", "-1", "0.5", "1.234567"]),
            )
            for key in sample_ids(120)
        ],
    }
