-- One row per value of raw_rows: raw_value as delivered, and value, which is null if missing.
SELECT src_pos, column_name, raw_value,
       CASE WHEN raw_value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN') THEN raw_value END AS value
FROM raw_rows
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    "substring", client_name, birth_date, registration_date, balance_event_date, available_balance_delta,
    available_balance, acc_currency_code, email, phone_number, is_active, preferred_contact_method,
    customer_segment, marketing_opt_in, address, city, state_province, zip_code, country))
