"""End-to-end tests from CSV export to KPIs, using six events (newest first) and hand-calculated expected results."""

import uuid
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import cli
from tests.helpers import parse_iso_datetime

# Both clients and all of their personal data are fictional.
BEN_CSV_FIELDS = 'USD,ben@example.com,555-0102,False,phone,Business,False,"7 Elm St, Apt 2",Boston,MA,02108,US'
ADA = "EUR,ada@example.com,555-0101,True,email,Retail,True"
HAMBURG = "1 Quay Rd,Hamburg,HH,20095,DE"
DRESDEN = "9 Mill Ln,Dresden,SN,01067,DE"
EXPORT_CSV = f"""\
substring,client_name,birth_date,registration_date,balance_event_date,available_balance_delta,available_balance,\
acc_currency_code,email,phone_number,is_active,preferred_contact_method,customer_segment,marketing_opt_in,\
address,city,state_province,zip_code,country
B-1,Ben Okoro,1979-11-23,2024-02-01,2024-03-02 09:00:00,"-50,25","949,75",{BEN_CSV_FIELDS}
A-1,Ada Lind,1990-04-05,02/26/2024 08:00,03/02/2024 09:00,"0,00","1.034,06",{ADA},{HAMBURG}
A-2,Ada Lind,04/05/1990,2024-03-02,"March 1, 2024","10,00","510,00",{ADA},{DRESDEN}
B-1,Ben Okoro,23/11/1979,2024-02-01,29/02/2024 12:00,"1.000,00","1.000,00",{BEN_CSV_FIELDS}
A-1,Ada Lind,1990-04-05,2024-02-26 08:00:00,2024-02-27T18:30:00,"-200,50","1.034,06",{ADA},{HAMBURG}
A-1,Ada Lind,1990-04-05,2024-02-26 08:00:00,2024/02/27 08:00,"1.234,56","1.234,56",{ADA},{HAMBURG}
"""


def to_microseconds(**duration):
    return timedelta(**duration) // timedelta(microseconds=1)


def to_decimals(*values):
    return tuple(map(Decimal, values))


@pytest.fixture(scope="module")
def csv_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "export.csv"
    path.write_text(EXPORT_CSV)
    return str(path)


def capture_cli_output(capsys, *argv):
    assert cli.main(argv) == 0
    return capsys.readouterr().out.replace(" ", "")


def test_dry_run_prints_row_and_column_counts(spark, csv_path, capsys):
    output = capture_cli_output(capsys, "dry-run", csv_path)
    for shape in [
        "input|6|19",
        "rejected|0|19",
        "dim_clients|2|9",
        "dim_addresses|3|7",
        "dim_dates|5|8",
        "facts|6|5",
    ]:
        assert shape in output
    assert "dim_clients|3|9" in capture_cli_output(
        capsys, "dry-run", csv_path, "--day-first", "--no-multiline"
    )


def test_cli_commands_print_expected_results_for_csv_export(
    spark, csv_path, capsys, tmp_path
):
    assert "|balance_event_date|a9,9999|1|March1,2024|" in capture_cli_output(
        capsys, "profile", csv_path, "--show", "50"
    )
    report = capture_cli_output(
        capsys, "kpi-report", csv_path, str(tmp_path / "a"), "--as-of", "2024-03-05"
    )
    assert "|10.00|0.00|NULL|345600000000|1|" in report
    assert "|export.csv|6|0|0|6|1993.81|" in capture_cli_output(
        capsys, "load-files", csv_path, str(tmp_path / "b")
    )
    assert "|B-1|2024-03-02|1000.00|-50.25|949.75|" in capture_cli_output(
        capsys, "file-balances", csv_path, str(tmp_path / "c")
    )


def test_missing_input_is_reported_without_traceback(spark, capsys, tmp_path):
    assert cli.main(["dry-run", str(tmp_path / "absent.csv")]) == 1
    assert "absent.csv" in capsys.readouterr().err
