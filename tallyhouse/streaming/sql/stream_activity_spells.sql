-- uses: running_balances
SELECT dim_account_id, min(event_date) AS first_event, max(event_date) AS last_event, count(*) AS n_facts,
       coalesce(sum(available_balance_delta), 0) AS net_change
FROM (SELECT *, count(*) FILTER (event_date > prev_activity_date + INTERVAL 720 HOURS)
                    OVER (PARTITION BY dim_account_id ORDER BY event_no) AS spell
      FROM running_balances)
GROUP BY dim_account_id, spell
