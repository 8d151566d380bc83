SELECT 'dim_clients' AS table_name, count(*) AS n_rows, 9 AS n_columns FROM wh_clients
UNION ALL SELECT 'dim_addresses', count(*), 7 FROM wh_addresses
UNION ALL SELECT 'dim_accounts', count(*), 5 FROM wh_accounts
UNION ALL SELECT 'dim_dates', count(*), 8 FROM wh_dates
UNION ALL SELECT 'fact_transactions', count(*), 6 FROM wh_transactions
