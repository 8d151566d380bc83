-- One row per value of raw_rows, read as its column's type.
-- uses: raw_cells, timestamp_readings, amount_readings
WITH kinds AS (
    SELECT *, CASE WHEN column_name LIKE '%date' THEN 'timestamp_ntz'
                   WHEN column_name LIKE 'available%' THEN 'decimal(18,2)'
                   WHEN column_name IN ('is_active', 'marketing_opt_in') THEN 'boolean'
                   ELSE 'string' END AS data_type
    FROM raw_cells
), readings AS (
    SELECT c.*,
           CASE WHEN data_type = 'timestamp_ntz' THEN t.reading END AS moment,
           CASE WHEN data_type = 'decimal(18,2)' THEN a.reading END AS amount,
           CASE WHEN data_type = 'boolean' AND lower(trim(c.value, ' ')) IN ('true', 'false')
                THEN lower(trim(c.value, ' ')) = 'true' END AS flag,
           data_type = 'decimal(18,2)' AND a.well_spelled AND a.reading IS NULL AS overflows
    FROM kinds c
    LEFT JOIN timestamp_readings t ON t.value = c.value
    LEFT JOIN amount_readings a ON a.value = c.value
)
SELECT *, value IS NOT NULL AND data_type != 'string'
          AND moment IS NULL AND amount IS NULL AND flag IS NULL AS unreadable
FROM readings
