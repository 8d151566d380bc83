-- uses: account_events
SELECT *, rank() OVER (PARTITION BY acc_currency_code, event_month ORDER BY turnover DESC) AS turnover_rank,
       turnover::DOUBLE / (sum(turnover) OVER (PARTITION BY acc_currency_code, event_month))::DOUBLE AS turnover_share
FROM (SELECT acc_currency_code, date_trunc('month', event_date)::DATE AS event_month, dim_account_id,
             sum(abs(available_balance_delta)) AS turnover
      FROM account_events JOIN wh_accounts USING (dim_account_id) GROUP BY ALL)
WHERE turnover > 0
QUALIFY turnover_rank <= 10
