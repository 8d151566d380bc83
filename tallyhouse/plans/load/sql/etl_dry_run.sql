-- uses: dim_clients, dim_accounts, dim_addresses, dim_dates, unnumbered_facts
SELECT 'input' AS table_name, count(*) AS n_rows, 19 AS n_columns FROM ledger_export
UNION ALL SELECT 'rejected', count(*), 19 FROM typed_rows WHERE NOT readable
UNION ALL SELECT 'dim_clients', count(*), 9 FROM dim_clients
UNION ALL SELECT 'dim_accounts', count(*), 5 FROM dim_accounts
UNION ALL SELECT 'dim_addresses', count(*), 7 FROM dim_addresses
UNION ALL SELECT 'dim_dates', count(*), 8 FROM dim_dates
UNION ALL SELECT 'facts', count(*), 5 FROM unnumbered_facts
