-- uses: kept_ids
SELECT * FROM kept_ids
WHERE transaction_id = kept_transaction_id AND dim_account_id IS NOT NULL AND event_date IS NOT NULL
