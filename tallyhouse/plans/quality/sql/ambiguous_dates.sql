-- uses: export_rows as raw_rows, typed_cells
WITH dated AS (
    SELECT src_pos, moment,
           regexp_matches(value, '^ *\d\d?[-/.]\d\d?[-/.]\d{4}') AND day(moment) <= 12 AND day(moment) != month(moment)
               AS is_ambiguous
    FROM typed_cells WHERE column_name = 'balance_event_date' AND moment IS NOT NULL
), readings AS (
    SELECT src_pos, moment AS month_first,
           try_strptime(strftime(moment, '%Y %m %d %H:%M:%S.%f'), '%Y %d %m %H:%M:%S.%f') AS day_first,
           last_value(if(is_ambiguous, NULL, moment) IGNORE NULLS) OVER (ORDER BY src_pos) AS neighbour_time
    FROM dated QUALIFY is_ambiguous
)
SELECT *, coalesce(abs(epoch_us(day_first) - epoch_us(neighbour_time))
                   < abs(epoch_us(month_first) - epoch_us(neighbour_time)), false) AS likely_day_first
FROM readings
