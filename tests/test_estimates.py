"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.catalog import build_sql_query
from tallyhouse.plans.quality import profiling
from tallyhouse.plans.reports.engagement import approx_active_accounts
from tallyhouse.plans.reports.flows import PERCENTILES, approx_amount_quantiles
from tallyhouse.sources.dataset import Dataset
from tests.helpers import collect_multiset, connect_duckdb, collect_tuples

VALUE_COUNTS_SQL = """
    SELECT name, value, count(*) AS n FROM (UNPIVOT ledger_export ON COLUMNS(* EXCLUDE src_pos))
    WHERE value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN') GROUP BY ALL"""


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, test_data, awkward_dir):
    """Return the path to a dataset large enough to force approximation, or to a small edge-case dataset."""
    return str(test_data / "sf0.1") if request.param == "large" else awkward_dir


def run_reference_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_distinct_counts(spark, data_dir):
    expected = {
        name: counts
        for name, *counts in run_reference_query(
            data_dir,
            f"SELECT name, sum(n), count(*) FROM ({VALUE_COUNTS_SQL}) GROUP BY 1",
        )
    }
    estimates = collect_tuples(profiling.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 19
    for name, n_present, estimate in estimates:
        assert [n_present, pytest.approx(estimate, rel=0.03, abs=1)] == expected[name]


def test_frequent_values(spark, data_dir):
    ((n_rows,),) = run_reference_query(data_dir, "SELECT count(*) FROM ledger_export")
    expected = {
        (name, value): count
        for name, value, count in run_reference_query(data_dir, VALUE_COUNTS_SQL)
    }
    estimates = collect_tuples(profiling.approx_frequent_values(spark, data_dir))
    assert len({row[:2] for row in estimates}) == len(estimates)
    assert {row[:2] for row in estimates} >= {
        key for key, count in expected.items() if count >= n_rows / 100
    }
    for name, value, estimate in estimates:
        assert (
            expected[name, value] >= n_rows / 200
            and abs(estimate - expected[name, value]) <= n_rows / 400
        )


def test_amount_quantiles(spark, data_dir):
    amounts_sql = """SELECT acc_currency_code, if(available_balance_delta > 0, 'in', 'out'),
                      list_sort(list(abs(available_balance_delta)))
               FROM wh_transactions LEFT JOIN wh_accounts USING (dim_account_id)
               WHERE available_balance_delta != 0 GROUP BY ALL"""
    groups = {
        (currency, direction): amounts
        for currency, direction, amounts in run_reference_query(data_dir, amounts_sql)
    }
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_amount_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for group, amounts in groups.items():
        counts, quantiles = zip(
            *(estimates[(*group, percentile)] for percentile in PERCENTILES),
            strict=True,
        )
        assert (
            set(counts) == {len(amounts)}
            and list(quantiles) == sorted(quantiles)
            and set(quantiles) <= set(amounts)
        )
        tolerance = len(amounts) / 1000 + 1
        for percentile, amount in zip(PERCENTILES, quantiles, strict=True):
            rank = len(amounts) * percentile / 100
            assert (
                bisect_left(amounts, amount) + 1 - tolerance
                <= rank
                <= bisect_right(amounts, amount) + tolerance
            )


def test_active_accounts(spark, data_dir):
    expected = run_reference_query(
        data_dir,
        f"""WITH active AS (SELECT DISTINCT dim_account_id AS id, event_date::DATE AS day
                            FROM ({build_sql_query("account_events")}))
            SELECT today, count(DISTINCT id) FILTER (day = today),
                   count(DISTINCT id) FILTER (day > today - 7), count(DISTINCT id)
            FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM active)
            LEFT JOIN active ON day BETWEEN today - 29 AND today GROUP BY today ORDER BY today""",
    )
    actual = sorted(collect_tuples(approx_active_accounts(spark, data_dir)))
    for (day, *estimates), (expected_day, *counts) in zip(
        actual, expected, strict=True
    ):
        assert day == expected_day and estimates == pytest.approx(counts, rel=0.04)


def test_sample_by_key_keeps_all_rows_per_key_regardless_of_row_order(spark, test_data):
    facts = Dataset(spark, str(test_data / "sf0.1")).facts
    sample = profiling.sample_by_key(facts, "client_id", 0.1, seed=1)
    sample_counts, full_counts = (
        dict(collect_tuples(df.groupBy("client_id").count())) for df in (sample, facts)
    )
    assert None not in sample_counts and sample_counts.items() <= full_counts.items()
    assert (
        abs(len(sample_counts) - len(full_counts) / 10) <= 1.2 * len(full_counts) ** 0.5
    )
    assert collect_multiset(
        profiling.sample_by_key(facts.repartition(5), "client_id", 0.1, seed=1)
    ) == collect_multiset(sample)
    other_seed_keys = set(
        collect_multiset(
            profiling.sample_by_key(facts, "client_id", 0.1, seed=2), "client_id"
        )
    )
    assert (
        sum((client_id,) in other_seed_keys for client_id in sample_counts)
        < len(sample_counts) / 4
    )
