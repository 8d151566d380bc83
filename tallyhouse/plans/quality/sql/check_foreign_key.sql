SELECT * FROM (
    SELECT 'wh_addresses', dim_address_id, 'client_id', client_id
    FROM wh_addresses ANTI JOIN wh_clients USING (client_id)
    UNION ALL
    SELECT 'wh_accounts', dim_account_id, 'client_id', client_id
    FROM wh_accounts ANTI JOIN wh_clients USING (client_id)
    UNION ALL
    SELECT 'wh_transactions', transaction_id, 'dim_date_id', dim_date_id
    FROM wh_transactions ANTI JOIN wh_dates USING (dim_date_id)
    UNION ALL
    SELECT 'wh_transactions', transaction_id, 'dim_account_id', dim_account_id
    FROM wh_transactions ANTI JOIN wh_accounts USING (dim_account_id)
    UNION ALL
    SELECT 'wh_transactions', transaction_id, 'client_id', client_id
    FROM wh_transactions ANTI JOIN wh_clients USING (client_id)
    UNION ALL
    SELECT 'staged_transactions', load_pos, 'dim_date_id', dim_date_id
    FROM staged_transactions ANTI JOIN wh_dates USING (dim_date_id)
    UNION ALL
    SELECT 'staged_transactions', load_pos, 'dim_account_id', dim_account_id
    FROM staged_transactions ANTI JOIN wh_accounts USING (dim_account_id)
    UNION ALL
    SELECT 'staged_transactions', load_pos, 'client_id', client_id
    FROM staged_transactions ANTI JOIN wh_clients USING (client_id)
) unmatched(table_name, row_key, column_name, missing_key)
WHERE missing_key IS NOT NULL
