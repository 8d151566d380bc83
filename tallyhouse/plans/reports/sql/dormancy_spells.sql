-- uses: account_events
SELECT *, epoch_us(coalesce(idle_until, TIMESTAMP '2024-01-01')) - epoch_us(idle_from) AS idle_us
FROM (SELECT dim_account_id, event_date AS idle_from,
             lead(event_date) OVER (PARTITION BY dim_account_id ORDER BY event_date) AS idle_until
      FROM account_events WHERE event_date < TIMESTAMP '2024-01-01')
WHERE idle_us >= 90 * 86400000000
