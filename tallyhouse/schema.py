"""Schema definitions for the ledger export and the warehouse tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
MONEY_INTEGER_DIGITS = 16

# Source column names in the export, mapped to their data types after cleaning.
EXPORT_TYPES = {
    "substring": "string",
    "client_name": "string",
    "birth_date": TIMESTAMP,
    "registration_date": TIMESTAMP,
    "balance_event_date": TIMESTAMP,
    "available_balance_delta": MONEY,
    "available_balance": MONEY,
    "acc_currency_code": "string",
    "email": "string",
    "phone_number": "string",
    "is_active": "boolean",
    "preferred_contact_method": "string",
    "customer_segment": "string",
    "marketing_opt_in": "boolean",
    "address": "string",
    "city": "string",
    "state_province": "string",
    "zip_code": "string",
    "country": "string",
}
EXPORT_COLUMNS = list(EXPORT_TYPES)
EXPORT_DDL = ", ".join(
    ["src_pos bigint", *(f"`{name}` string" for name in EXPORT_COLUMNS)]
)

# Export columns that get more descriptive names in the cleaned ledger.
LEDGER_COLUMN_RENAMES = {"substring": "account_id", "client_name": "account_holder"}

TIMESTAMP_COLUMNS = [name for name, dtype in EXPORT_TYPES.items() if dtype == TIMESTAMP]
AMOUNT_COLUMNS = [name for name, dtype in EXPORT_TYPES.items() if dtype == MONEY]

# Natural key: ledger rows that match on these columns describe the same event.
EVENT_KEY_COLUMNS = ["account_id", "balance_event_date", *AMOUNT_COLUMNS]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A warehouse table's ordered columns and parent tables. Foreign keys use the parent's key column name."""

    name: str
    declared_types: dict[str, str]
    parents: tuple[TableSpec, ...] = ()
    key_width: int = 1

    @property
    def columns(self) -> list[str]:
        return list(self.declared_types)

    @property
    def key(self) -> list[str]:
        """The primary key columns, which always come first in the schema."""
        return self.columns[: self.key_width]

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[self.key_width :]

    @property
    def text_limits(self) -> dict[str, int]:
        varchar_matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", dtype)
            for name, dtype in self.declared_types.items()
        }
        return {name: int(match[1]) for name, match in varchar_matches.items() if match}

    @property
    def types(self) -> dict[str, str]:
        """The storage types. Parquet does not enforce lengths, so varchar is stored as string and checked separately."""
        return self.declared_types | dict.fromkeys(self.text_limits, "string")

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())


CLIENTS = TableSpec(
    "dim_clients",
    {
        "client_id": "bigint",
        "name": "varchar(255)",
        "birth_date": TIMESTAMP,
        "email": "varchar(255)",
        "phone_number": "varchar(50)",
        "is_active": "boolean",
        "preferred_contact_method": "varchar(50)",
        "customer_segment": "varchar(50)",
        "marketing_opt_in": "boolean",
    },
)
ADDRESSES = TableSpec(
    "dim_addresses",
    {
        "dim_address_id": "bigint",
        "client_id": "bigint",
        "address": "varchar(100)",
        "city": "varchar(100)",
        "state_province": "varchar(20)",
        "zip_code": "varchar(20)",
        "country": "varchar(100)",
    },
    parents=(CLIENTS,),
)
ACCOUNTS = TableSpec(
    "dim_accounts",
    {
        "dim_account_id": "bigint",
        "account_id": "varchar(50)",
        "client_id": "bigint",
        "registration_date": TIMESTAMP,
        "acc_currency_code": "varchar(10)",
    },
    parents=(CLIENTS,),
)
# One row per event timestamp rather than per day, so this dimension is about as large as the fact table.
DATES = TableSpec(
    "dim_dates",
    {
        "dim_date_id": "bigint",
        "event_date": TIMESTAMP,
        "day": "int",
        "month": "int",
        "month_name": "varchar(20)",
        "quarter": "int",
        "year": "int",
        "weekday_name": "varchar(20)",
    },
)
FACTS = TableSpec(
    "fact_transactions",
    {
        "transaction_id": "bigint",
        "dim_date_id": "bigint",
        "dim_account_id": "bigint",
        "client_id": "bigint",
        "available_balance_delta": MONEY,
        "available_balance": MONEY,
    },
    parents=(DATES, ACCOUNTS, CLIENTS),
)
# Facts with their event timestamps, materialized on demand so reports avoid joining two fact-sized tables.
TIMED_FACTS = TableSpec(
    "mv_timed_facts",
    {**FACTS.declared_types, "event_date": TIMESTAMP, "has_date_row": "boolean"},
)
DAILY_BALANCES = TableSpec(
    "mv_daily_balances",
    {
        "dim_account_id": "bigint",
        "balance_date": "date",
        "starting_balance": MONEY_TOTAL,
        "balance_delta": MONEY_TOTAL,
        "closing_balance": MONEY_TOTAL,
    },
    key_width=2,
)

# Star schema tables in load order: each table references only tables from earlier stages.
LOAD_STAGES = ((CLIENTS, DATES), (ADDRESSES, ACCOUNTS), (FACTS,))
STAR_TABLES = tuple(spec for load_stage in LOAD_STAGES for spec in load_stage)

CLIENT_ATTRIBUTES = [name for name in CLIENTS.attributes if name != "name"]
ADDRESS_ATTRIBUTES = [name for name in ADDRESSES.attributes if name != "client_id"]

# Warehouse varchar length limits, keyed by source column name in the export.
EXPORT_TEXT_LIMITS = {
    {"account_id": "substring", "name": "client_name"}.get(name, name): limit
    for spec in (CLIENTS, ADDRESSES, ACCOUNTS)
    for name, limit in spec.text_limits.items()
}
