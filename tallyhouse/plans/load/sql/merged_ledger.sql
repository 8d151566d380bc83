-- The typed export with the client ids of the merged warehouse.
-- uses: clean_ledger, upsert_clients
SELECT l.* REPLACE (c.client_id AS client_id)
FROM clean_ledger l
JOIN (SELECT name, min(client_id) AS client_id FROM upsert_clients GROUP BY name) c
  ON c.name IS NOT DISTINCT FROM l.account_holder
