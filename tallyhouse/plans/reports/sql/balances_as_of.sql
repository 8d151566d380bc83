-- uses: account_events
SELECT as_of, a.dim_account_id, coalesce(sum(available_balance_delta), 0) AS computed_balance,
       last(available_balance ORDER BY event_date, transaction_id)
           FILTER (available_balance IS NOT NULL) AS reported_balance,
       max(event_date) FILTER (available_balance IS NOT NULL) AS reported_at
FROM (SELECT dim_account_id, unnest(['2023-04-01', '2023-07-01', '2023-10-01', '2024-01-01'])::DATE AS as_of
      FROM wh_accounts) a
LEFT JOIN account_events e ON e.dim_account_id = a.dim_account_id AND e.event_date < a.as_of
GROUP BY as_of, a.dim_account_id
