-- uses: signed_facts
SELECT dim_account_id, a.account_id, a.client_id AS holder_id, t.client_id,
       count(*) AS n_facts, sum(inflow) AS positive_flows, sum(outflow) AS negative_flows
FROM signed_facts t JOIN wh_accounts a USING (dim_account_id)
WHERE t.client_id IS NOT NULL AND t.client_id IS DISTINCT FROM a.client_id
  AND NOT EXISTS (FROM wh_accounts joint WHERE joint.account_id = a.account_id AND joint.client_id = t.client_id)
GROUP BY ALL
