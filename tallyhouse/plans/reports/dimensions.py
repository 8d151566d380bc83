"""Dimension views that can be joined to facts without fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import first_per_key, lookup_join


def get_latest_addresses(addresses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of each client's latest address: the one with the lowest id, listed first in the export."""
    client_addresses = addresses.filter("client_id IS NOT NULL").select(
        "dim_address_id", "client_id", *columns
    )
    return first_per_key(client_addresses, ["client_id"], "dim_address_id").drop(
        "dim_address_id"
    )


def build_client_profiles(
    clients: DataFrame, addresses: DataFrame, address_columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``client_id`` in either table, with the client's attributes and latest address."""
    return clients.join(
        get_latest_addresses(addresses, address_columns), "client_id", "full"
    )


def with_currency(df: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``acc_currency_code`` of each row's account."""
    return lookup_join(
        df,
        accounts.select("dim_account_id", "acc_currency_code"),
        ["dim_account_id"],
        how,
    )
