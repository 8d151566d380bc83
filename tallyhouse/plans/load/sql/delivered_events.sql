-- uses: csv_scan as raw_rows, typed_rows
SELECT account_id AS dim_account_id, balance_event_date AS event_date, available_balance_delta
FROM typed_rows
WHERE readable AND account_id IS NOT NULL AND balance_event_date IS NOT NULL
