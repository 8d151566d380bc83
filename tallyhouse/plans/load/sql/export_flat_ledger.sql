-- uses: newest_addresses
SELECT t.transaction_id, d.event_date, date_trunc('month', d.event_date)::DATE AS event_month,
       a.account_id, a.acc_currency_code, c.name, c.customer_segment, h.city, h.country,
       t.available_balance_delta, t.available_balance
FROM wh_transactions t
LEFT JOIN wh_dates d ON d.dim_date_id = t.dim_date_id
LEFT JOIN wh_accounts a ON a.dim_account_id = t.dim_account_id
LEFT JOIN wh_clients c ON c.client_id = t.client_id
LEFT JOIN newest_addresses h ON h.client_id = t.client_id
