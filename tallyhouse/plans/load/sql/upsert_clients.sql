-- uses: clean_ledger
WITH newest AS (
    SELECT src_pos, account_holder AS name, birth_date, email, phone_number, is_active,
           preferred_contact_method, customer_segment, marketing_opt_in
    FROM clean_ledger
    QUALIFY row_number() OVER (PARTITION BY account_holder ORDER BY src_pos) = 1
), matched AS (
    SELECT (SELECT min(client_id) FROM wh_clients c WHERE c.name IS NOT DISTINCT FROM n.name) AS client_id, n.*
    FROM newest n
), updated AS (
    SELECT * EXCLUDE (src_pos) FROM matched WHERE client_id IS NOT NULL
    EXCEPT SELECT * FROM wh_clients
)
SELECT *, 'unchanged' AS change FROM wh_clients ANTI JOIN updated USING (client_id)
UNION ALL SELECT *, 'updated' FROM updated
UNION ALL
SELECT (SELECT coalesce(max(client_id), 0) FROM wh_clients) + row_number() OVER (ORDER BY src_pos),
       * EXCLUDE (client_id, src_pos), 'inserted'
FROM matched WHERE client_id IS NULL
