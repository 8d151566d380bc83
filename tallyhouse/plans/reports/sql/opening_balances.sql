-- uses: latest_openings
SELECT DISTINCT dim_account_id, coalesce(opening, 0)::DECIMAL(38, 2) AS initial_balance,
                opening IS NOT NULL AS is_supplied
FROM wh_transactions LEFT JOIN latest_openings USING (dim_account_id)
WHERE dim_account_id IS NOT NULL
