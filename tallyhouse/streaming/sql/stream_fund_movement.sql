-- uses: clean_ledger
SELECT acc_currency_code, balance_event_date::DATE AS event_day, count(*) AS n_events,
       sum(greatest(available_balance_delta, 0)) AS positive_flows,
       sum(least(available_balance_delta, 0)) AS negative_flows
FROM clean_ledger
GROUP BY ALL
