-- uses: signed_facts
SELECT dayname(event_date) AS weekday_name, hour(event_date)::INT AS event_hour, count(*) AS n_facts,
       count(DISTINCT dim_account_id) AS n_accounts, sum(inflow) AS positive_flows, sum(outflow) AS negative_flows
FROM signed_facts
WHERE event_date IS NOT NULL
GROUP BY CUBE (weekday_name, event_hour)
HAVING count(*) > 0
