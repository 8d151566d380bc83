-- Every fact with its time, if known, and its delta split by sign.
SELECT t.*, d.event_date, d.dim_date_id IS NOT NULL AS has_date_row,
       if(available_balance_delta > 0, available_balance_delta, 0) AS inflow,
       if(available_balance_delta < 0, available_balance_delta, 0) AS outflow
FROM wh_transactions t LEFT JOIN wh_dates d ON d.dim_date_id = t.dim_date_id
