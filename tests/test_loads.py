"""Tests for load side outputs, validation failures, recovery after interruption and idempotency.

All rows are synthetic, and some are deliberately corrupted.
"""

from decimal import Decimal

import pytest

from tallyhouse.catalog import build_sql_query
from tallyhouse.errors import DataValidationError
from tallyhouse.plans.load import cleaning, derived, merges, star
from tallyhouse.plans.reports import balances
from tallyhouse.schema import (
    ACCOUNTS,
    ADDRESSES,
    CLIENTS,
    DAILY_BALANCES,
    DATES,
    EXPORT_COLUMNS,
    FACTS,
    STAR_TABLES,
)
from tallyhouse.sources.csv_files import write_export
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_data import write_tables
from tests.helpers import (
    assert_matches_sql,
    parse_iso_datetime,
    collect_multiset,
    events,
    export,
    make_export_rows,
    make_df,
    stopping_at,
    collect_tuples,
)


def write_csv_export(spark, output_dir, *overrides):
    write_export(export(spark, *overrides), str(output_dir))
    return str(output_dir)


def collect_tables(warehouse, specs=(*STAR_TABLES, DAILY_BALANCES)):
    return {spec.name: collect_multiset(warehouse.read(spec)) for spec in specs}


def recompute_balances(spark, warehouse):
    return collect_multiset(
        balances.compute_daily_balances(
            balances.aggregate_daily_changes(
                Dataset(spark, warehouse.path).account_events
            )
        )
    )


def test_unparseable_rows_are_quarantined_unchanged_or_fail_in_strict_mode(
    spark, tmp_path
):
    rows = make_export_rows(
        {}, {"birth_date": "soon", "available_balance": "1,2,3", "country": "NA"}
    )
    data_dir = str(write_tables(tmp_path / "data", {"ledger_export": rows}))
    with pytest.raises(DataValidationError, match="position 2: unreadable birth_date"):
        star.clean_ledger(spark, data_dir, output=str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()

    assert collect_tuples(
        star.clean_ledger(spark, data_dir, output=str(tmp_path)), "src_pos"
    ) == [(1,)]
    problems = ["unreadable birth_date", "unreadable available_balance"]
    assert collect_tuples(Table(spark, str(tmp_path / "quarantine")).read()) == [
        (*rows[1], problems)
    ]

    cleaning.parse_mixed_timestamps(spark, data_dir, output=str(tmp_path))
    cleaning.parse_locale_amounts(spark, data_dir, output=str(tmp_path))
    assert collect_tuples(
        Table(spark, str(tmp_path / "unreadable_timestamps")).read()
    ) == [(2, "birth_date", "soon")]
    assert collect_tuples(
        Table(spark, str(tmp_path / "unreadable_amounts")).read()
    ) == [(2, "available_balance", "1,2,3")]


def test_parses_values_with_custom_dialect(spark):
    raw_df = export(
        spark,
        {
            "country": "NA",
            "city": "-",
            "balance_event_date": "3/4/2024",
            "available_balance": "1,234.5",
        },
    )
    dialect = cleaning.Dialect(
        missing_tokens=("-",), thousands=",", decimal_mark=".", day_first=True
    )
    ledger = cleaning.parse_valid_rows(raw_df, dialect)
    assert collect_tuples(
        ledger, "country", "city", "balance_event_date", "available_balance"
    ) == [("NA", None, parse_iso_datetime("2024-04-03"), Decimal("1234.5"))]


def test_incremental_load_is_idempotent_across_failures(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    baseline, interrupted = (data.working_copy(STAR_TABLES) for _ in range(2))
    for warehouse in (baseline, interrupted):
        derived.store_daily_balances(warehouse)
    appended = collect_multiset(merges.load_export(baseline, data.export))

    for spec in (ACCOUNTS, FACTS):
        with stopping_at(spec.name):
            merges.load_export(interrupted, data.export)
    for _ in range(2):
        assert (
            collect_multiset(merges.load_export(interrupted, data.export)) == appended
        )

    assert collect_tables(interrupted) == collect_tables(baseline)
    assert (
        collect_multiset(baseline.read(FACTS))
        == collect_multiset(data.facts) + appended
    )
    assert collect_multiset(baseline.read(DAILY_BALANCES)) == recompute_balances(
        spark, baseline
    )
    invalid_df = cleaning.get_invalid_rows(cleaning.parse_export(data.export))
    quarantined_df = interrupted.quarantine("rows").read()
    assert collect_multiset(
        quarantined_df, "src_pos", *EXPORT_COLUMNS
    ) == collect_multiset(invalid_df, "src_pos", *EXPORT_COLUMNS)
    assert_matches_sql(
        baseline.read(ADDRESSES)
        .exceptAll(data.addresses)
        .drop("dim_address_id")
        .toArrow(),
        f"""SELECT client_id, address, city, state_province, zip_code, country FROM ({build_sql_query("merged_ledger")})
            EXCEPT SELECT * EXCLUDE (dim_address_id) FROM wh_addresses""",
        awkward_dir,
    )


def test_snapshot_applies_each_batch_exactly_once(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    warehouse = data.working_copy(STAR_TABLES)
    first_batch = data.staged_facts.filter("load_pos < 2500")
    second_batch = data.staged_facts.filter("load_pos >= 2500")
    derived.store_daily_balances(warehouse)
    with stopping_at(DAILY_BALANCES.name):
        merges.append_facts(warehouse, first_batch)
    merges.append_facts(warehouse, second_batch)
    merges.append_facts(warehouse, first_batch)
    assert collect_multiset(warehouse.read(DAILY_BALANCES)) == recompute_balances(
        spark, warehouse
    )


def test_dimension_merges_are_idempotent(spark, awkward_dir, tmp_path):
    def merge_all():
        jobs = (merges.upsert_clients, merges.merge_accounts, merges.extend_dates)
        results = [job(spark, awkward_dir, output=str(tmp_path)) for job in jobs]
        return results, collect_tables(
            Warehouse(spark, str(tmp_path)), (CLIENTS, ACCOUNTS, DATES)
        )

    _, first_run_tables = merge_all()
    (clients, accounts, dates), second_run_tables = merge_all()
    assert second_run_tables == first_run_tables
    assert (
        clients.filter("change != 'unchanged'").isEmpty()
        and accounts.filter("is_new").isEmpty()
        and dates.isEmpty()
    )


def test_staged_facts_are_appended_once_and_rejects_list_foreign_key_violations(
    spark, awkward_dir, tmp_path
):
    with stopping_at(FACTS.name, after_writes=1):
        merges.append_load(spark, awkward_dir, output=str(tmp_path))
    for _ in range(2):
        stored_facts = merges.append_load(spark, awkward_dir, output=str(tmp_path))
        assert_matches_sql(
            stored_facts.toArrow(), build_sql_query("append_load"), awkward_dir
        )

    data = Dataset(spark, awkward_dir)
    rejects = Warehouse(spark, str(tmp_path)).quarantine("facts").read().collect()
    assert (
        rejects
        and stored_facts.count() + len(rejects)
        == data.facts.count() + data.staged_facts.count()
    )
    valid_ids = {
        spec.id_column: {None, *(row[0] for row in data.table(spec).collect())}
        for spec in FACTS.parents
    }
    for reject in rejects:
        assert reject.broken_references == [
            key for key, ids in valid_ids.items() if reject[key] not in ids
        ]


def test_incremental_snapshot_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    with stopping_at(DAILY_BALANCES.name, after_writes=1):
        merges.refresh_daily_balances(
            spark, awkward_dir, output=str(tmp_path / "refreshed")
        )
    change_counts = [
        merges.refresh_daily_balances(
            spark, awkward_dir, output=str(tmp_path / "refreshed")
        ).count()
        for _ in range(2)
    ]
    assert change_counts[0] > 0 and change_counts[1] == 0

    merges.append_load(spark, awkward_dir, output=str(tmp_path / "appended"))
    refreshed = Warehouse(spark, str(tmp_path / "refreshed"))
    appended = Dataset(spark, awkward_dir).working_copy(
        [DATES], str(tmp_path / "appended")
    )
    assert collect_multiset(refreshed.read(DAILY_BALANCES)) == recompute_balances(
        spark, appended
    )


def test_restatement_preserves_opening_balance(spark):
    opening_balances = make_df(
        spark, "dim_account_id bigint, opening decimal(18,2)", [(1, 100)]
    )
    snapshot = balances.compute_daily_balances(
        balances.aggregate_daily_changes(events(spark, (1, "2024-01-03", 5, None))),
        opening_balances,
    )
    restated = balances.restate_balances(
        snapshot,
        balances.aggregate_daily_changes(events(spark, (1, "2024-01-01", -1, None))),
    )
    assert collect_tuples(
        restated.orderBy("balance_date"),
        "starting_balance",
        "closing_balance",
        "change",
    ) == [
        (100, 99, "inserted"),
        (99, 99, "inserted"),
        (99, 104, "updated"),
    ]
