-- uses: merged_ledger
SELECT *, false AS is_new FROM wh_accounts
UNION ALL
SELECT (SELECT coalesce(max(dim_account_id), 0) FROM wh_accounts) + row_number() OVER (ORDER BY min(src_pos)),
       account_id, client_id, registration_date, acc_currency_code, true
FROM merged_ledger l
ANTI JOIN wh_accounts a
  ON a.account_id IS NOT DISTINCT FROM l.account_id AND a.client_id = l.client_id
 AND a.registration_date IS NOT DISTINCT FROM l.registration_date
 AND a.acc_currency_code IS NOT DISTINCT FROM l.acc_currency_code
GROUP BY account_id, client_id, registration_date, acc_currency_code
