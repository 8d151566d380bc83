-- uses: dim_dates
SELECT (SELECT coalesce(max(dim_date_id), 0) FROM wh_dates) + row_number() OVER (ORDER BY d.dim_date_id) AS dim_date_id,
       d.* EXCLUDE (dim_date_id)
FROM dim_dates d ANTI JOIN wh_dates w ON w.event_date IS NOT DISTINCT FROM d.event_date
