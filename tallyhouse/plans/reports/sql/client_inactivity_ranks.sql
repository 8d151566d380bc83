-- uses: signed_facts
SELECT client_id, max(gap) AS max_inactivity_us,
       if(max(gap) IS NULL, NULL, rank() OVER (ORDER BY max(gap) DESC NULLS LAST)) AS longest_gap_rank,
       epoch_us(TIMESTAMP '2024-01-01') - epoch_us(max(event_date)) AS since_latest_activity_us,
       rank() OVER (ORDER BY max(event_date)) AS inactivity_rank
FROM (SELECT *, epoch_us(event_date)
                - epoch_us(lag(event_date) OVER (PARTITION BY client_id ORDER BY event_date)) AS gap
      FROM signed_facts WHERE client_id IS NOT NULL AND event_date IS NOT NULL)
GROUP BY client_id
