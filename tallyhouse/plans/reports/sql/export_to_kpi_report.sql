-- uses: clean_ledger
WITH events AS (
    SELECT account_id, registration_date, available_balance_delta AS delta, epoch_us(balance_event_date) AS at_us,
           at_us - lag(at_us) OVER (PARTITION BY account_id ORDER BY at_us) AS gap
    FROM clean_ledger WHERE account_id IS NOT NULL
)
SELECT account_id, min(at_us) - epoch_us(min(registration_date)) AS first_event_interval_us,
       sum(if(delta > 0, delta, 0)) AS positive_flows, sum(if(delta < 0, delta, 0)) AS negative_flows,
       max(gap) AS max_inactivity_us, epoch_us(TIMESTAMP '2025-07-01') - max(at_us) AS since_latest_activity_us,
       rank() OVER (ORDER BY max(at_us) NULLS FIRST) AS inactivity_rank
FROM events GROUP BY account_id
