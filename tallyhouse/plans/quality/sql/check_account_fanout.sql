-- uses: clean_ledger
SELECT account_id, count(DISTINCT (account_holder, registration_date, acc_currency_code)) AS n_variants,
       count(*) AS n_events, n_events * (n_variants - 1) AS extra_facts,
       sum(greatest(available_balance_delta, 0)) * (n_variants - 1) AS extra_inflow,
       sum(least(available_balance_delta, 0)) * (n_variants - 1) AS extra_outflow
FROM clean_ledger
GROUP BY account_id
HAVING n_variants > 1
