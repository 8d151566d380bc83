-- uses: signed_facts, newest_addresses
SELECT h.country, c.customer_segment, a.acc_currency_code, count(*) AS n_facts,
       count(DISTINCT t.client_id) AS n_clients, sum(inflow) AS positive_flows, sum(outflow) AS negative_flows
FROM signed_facts t
LEFT JOIN wh_accounts a ON a.dim_account_id = t.dim_account_id
LEFT JOIN wh_clients c ON c.client_id = t.client_id
LEFT JOIN newest_addresses h ON h.client_id = t.client_id
WHERE NOT EXISTS (FROM wh_accounts b WHERE b.account_id = a.account_id AND b.dim_account_id < a.dim_account_id)
GROUP BY ALL
