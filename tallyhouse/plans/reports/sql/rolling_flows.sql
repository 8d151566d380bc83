-- uses: account_events
SELECT DISTINCT dim_account_id, event_date::DATE AS event_day, count(*) OVER recent AS n_facts_30d,
                sum(inflow) OVER recent AS positive_flows_30d, sum(outflow) OVER recent AS negative_flows_30d
FROM account_events
WINDOW recent AS (PARTITION BY dim_account_id ORDER BY event_date::DATE RANGE INTERVAL 29 DAYS PRECEDING)
