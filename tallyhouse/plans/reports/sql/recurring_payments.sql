-- uses: account_events
WITH days AS (
    SELECT dim_account_id, available_balance_delta, event_date::DATE AS paid_on, count(*) AS n_facts
    FROM account_events WHERE available_balance_delta != 0
    GROUP BY ALL
), payments AS (
    SELECT *, coalesce(abs(paid_on - (lag(paid_on) OVER series + INTERVAL 1 MONTH)::DATE) > 3, false)::INT AS off_beat
    FROM days
    WINDOW series AS (PARTITION BY dim_account_id, available_balance_delta ORDER BY paid_on)
), runs AS (
    SELECT *, sum(off_beat) OVER (PARTITION BY dim_account_id, available_balance_delta ORDER BY paid_on) AS run,
           2 + length((sum(off_beat) OVER (PARTITION BY dim_account_id))::VARCHAR) AS months_needed
    FROM payments
)
SELECT dim_account_id, available_balance_delta, min(paid_on) AS first_day, max(paid_on) AS last_day,
       count(*)::INT AS n_months, sum(n_facts)::BIGINT AS n_facts, count(DISTINCT day(paid_on)) = 1 AS is_fixed_day
FROM runs
GROUP BY dim_account_id, available_balance_delta, run
HAVING n_months >= max(months_needed)
