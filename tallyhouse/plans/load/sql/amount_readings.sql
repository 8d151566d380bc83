-- Each spelling in an amount column of raw_rows, with its reading or null.
-- uses: raw_cells
WITH bare AS (
    SELECT DISTINCT value, replace(trim(value, ' '), '.', '') AS number
    FROM raw_cells
    WHERE column_name IN ('available_balance_delta', 'available_balance') AND value IS NOT NULL
), measured AS (
    SELECT value, number, regexp_full_match(number, '[+-]?\d+(,\d+)?') AS well_spelled,
           regexp_extract(number, '\d+') || rpad(split_part(number, ',', 2), 3, '0') AS thousandths,
           (TRY_CAST(thousandths AS HUGEINT) + 5) // 10 AS cents
    FROM bare
)
SELECT value, well_spelled,
       CASE WHEN well_spelled AND cents < 1000000000000000000
            THEN (if(number LIKE '-%', -cents, cents)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
       END AS reading
FROM measured
