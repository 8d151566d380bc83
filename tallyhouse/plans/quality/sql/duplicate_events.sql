-- uses: clean_ledger
SELECT account_id, balance_event_date, available_balance_delta, available_balance,
       count(*) AS n_copies, min(src_pos) AS first_pos, max(src_pos) AS last_pos
FROM clean_ledger
WHERE account_id IS NOT NULL AND balance_event_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
