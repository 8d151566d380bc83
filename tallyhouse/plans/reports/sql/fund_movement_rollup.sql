-- uses: signed_facts
SELECT level, acc_currency_code,
       if(level != 'currency', year(event_date), NULL)::INT AS year,
       if(level IN ('month', 'quarter'), quarter(event_date), NULL)::INT AS quarter,
       if(level = 'month', month(event_date), NULL)::INT AS month,
       count(*) AS n_facts, sum(inflow) AS positive_flows, sum(outflow) AS negative_flows
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'currency']) AS level FROM signed_facts)
LEFT JOIN wh_accounts USING (dim_account_id)
GROUP BY ALL
