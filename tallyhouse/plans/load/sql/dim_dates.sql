-- uses: clean_ledger
SELECT row_number() OVER (ORDER BY event_date NULLS LAST) AS dim_date_id, event_date,
       day(event_date)::INT AS day, month(event_date)::INT AS month, monthname(event_date) AS month_name,
       quarter(event_date)::INT AS quarter, year(event_date)::INT AS year, dayname(event_date) AS weekday_name
FROM (SELECT DISTINCT balance_event_date AS event_date FROM clean_ledger)
