-- uses: dim_clients
SELECT table_name, key_value, count(*) AS n_rows
FROM (SELECT 'dim_clients' AS table_name, client_id AS key_value FROM dim_clients
      UNION ALL SELECT 'initial_balances', dim_account_id FROM initial_balances)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
