-- uses: events_before_and_after as counted_events, balances_by_day
WITH versions AS (
    SELECT b.dim_account_id.version AS version, * REPLACE (b.dim_account_id.id AS dim_account_id) FROM balances_by_day b
)
SELECT n.* EXCLUDE (version), if(o.version IS NULL, 'inserted', 'updated') AS change
FROM versions n
LEFT JOIN versions o ON o.version = 'old' AND o.dim_account_id = n.dim_account_id AND o.balance_date = n.balance_date
WHERE n.version = 'new'
  AND (o.starting_balance IS DISTINCT FROM n.starting_balance OR o.closing_balance IS DISTINCT FROM n.closing_balance)
