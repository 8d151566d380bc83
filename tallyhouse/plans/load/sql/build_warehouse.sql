-- uses: clean_ledger, check_column_limits
WITH kept AS (
    SELECT * FROM clean_ledger ANTI JOIN check_column_limits USING (src_pos)
), dated AS (
    SELECT *,
           max(balance_event_date::DATE) OVER (PARTITION BY account_id) - balance_event_date::DATE + 1 AS days_in_force
    FROM kept WHERE balance_event_date IS NOT NULL
), per_account AS (
    -- A delta is part of every closing balance from its own day to the account's last.
    SELECT max(days_in_force) AS n_days, sum(available_balance_delta::DECIMAL(38, 2) * days_in_force) AS closes
    FROM dated GROUP BY account_id
)
SELECT 'dim_clients' AS table_name, count(*) AS n_rows, 9 AS n_columns, NULL::DECIMAL(38, 2) AS amount_total
FROM (SELECT DISTINCT account_holder FROM kept)
UNION ALL SELECT 'dim_addresses', count(*), 7, NULL
FROM (SELECT DISTINCT account_holder, address, city, state_province, zip_code, country FROM kept)
UNION ALL SELECT 'dim_accounts', count(*), 5, NULL FROM (SELECT DISTINCT account_id FROM kept)
UNION ALL SELECT 'dim_dates', count(*), 8, NULL FROM (SELECT DISTINCT balance_event_date FROM kept)
UNION ALL SELECT 'fact_transactions', count(*), 6, coalesce(sum(available_balance_delta), 0) FROM kept
UNION ALL SELECT 'mv_daily_balances', coalesce(sum(n_days), 0)::BIGINT, 5, coalesce(sum(closes), 0) FROM per_account
