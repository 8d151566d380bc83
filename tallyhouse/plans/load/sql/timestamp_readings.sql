-- Each spelling in a date column of raw_rows, with its reading or null.
-- uses: raw_cells
WITH halves AS (
    SELECT DISTINCT value,
           regexp_extract(trim(value, ' '), '(?s)^(.*?)(?:[ T](\d{1,2}):(\d\d)(?::(\d\d)(?:\.(\d{1,6}))?)?)?$',
                          ['date', 'hour', 'minute', 'second', 'fraction']) AS part
    FROM raw_cells
    WHERE column_name IN ('birth_date', 'registration_date', 'balance_event_date') AND value IS NOT NULL
), words AS (
    SELECT *, regexp_extract_all(part.date, '[0-9]+|[A-Za-z]+') AS w FROM halves
), arranged AS (
    SELECT value, part, CASE
        WHEN regexp_full_match(part.date, '\d{8}') THEN [w[1][1:4], w[1][5:6], w[1][7:8]]
        WHEN regexp_full_match(part.date, '\d{4}(-\d\d?-|/\d\d?/|\.\d\d?\.)\d\d?') THEN w
        WHEN regexp_full_match(part.date, '\d\d?(-\d\d?-|/\d\d?/|\.\d\d?\.)\d{4}')
            THEN CASE WHEN TRY_CAST(w[1] AS INT) > 12 THEN [w[3], w[2], w[1]] ELSE [w[3], w[1], w[2]] END
        WHEN regexp_full_match(part.date, '[A-Za-z]+ \d\d?, \d{4}')
            THEN [w[3], month(try_strptime(w[1], ['%B', '%b']))::VARCHAR, w[2]]
        WHEN regexp_full_match(part.date, '\d\d?( [A-Za-z]+ |-[A-Za-z]+-)\d{4}')
            THEN [w[3], month(try_strptime(w[2], ['%B', '%b']))::VARCHAR, w[1]]
        END AS ymd,
        coalesce(TRY_CAST(part.hour AS BIGINT), 0) AS h,
        coalesce(TRY_CAST(part.minute AS BIGINT), 0) AS m,
        coalesce(TRY_CAST(part.second AS BIGINT), 0) AS s
    FROM words
)
SELECT value,
       CASE WHEN TRY_CAST(ymd[1] AS INT) BETWEEN 1678 AND 2261 AND h < 24 AND m < 60 AND s < 60
            THEN TRY_CAST(ymd[1] || '-' || ymd[2] || '-' || ymd[3] AS DATE)
                 + to_microseconds(((h * 60 + m) * 60 + s) * 1000000 + rpad(part.fraction, 6, '0')::BIGINT)
       END AS reading
FROM arranged
