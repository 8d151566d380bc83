-- uses: signed_facts
SELECT *, epoch_us(newest_before) - epoch_us(event_date) AS lateness_us
FROM (SELECT transaction_id, dim_account_id, event_date, max(event_date) OVER (ORDER BY transaction_id) AS newest_before
      FROM signed_facts)
WHERE event_date < newest_before - INTERVAL 168 HOURS
