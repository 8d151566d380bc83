-- Every row of raw_rows, typed, and whether it is readable.
-- uses: typed_cells
SELECT src_pos,
       max(value) FILTER (column_name = 'substring') AS account_id,
       max(value) FILTER (column_name = 'client_name') AS account_holder,
       max(moment) FILTER (column_name = 'birth_date') AS birth_date,
       max(moment) FILTER (column_name = 'registration_date') AS registration_date,
       max(moment) FILTER (column_name = 'balance_event_date') AS balance_event_date,
       max(amount) FILTER (column_name = 'available_balance_delta') AS available_balance_delta,
       max(amount) FILTER (column_name = 'available_balance') AS available_balance,
       max(value) FILTER (column_name = 'acc_currency_code') AS acc_currency_code,
       max(value) FILTER (column_name = 'email') AS email,
       max(value) FILTER (column_name = 'phone_number') AS phone_number,
       max(flag) FILTER (column_name = 'is_active') AS is_active,
       max(value) FILTER (column_name = 'preferred_contact_method') AS preferred_contact_method,
       max(value) FILTER (column_name = 'customer_segment') AS customer_segment,
       max(flag) FILTER (column_name = 'marketing_opt_in') AS marketing_opt_in,
       max(value) FILTER (column_name = 'address') AS address,
       max(value) FILTER (column_name = 'city') AS city,
       max(value) FILTER (column_name = 'state_province') AS state_province,
       max(value) FILTER (column_name = 'zip_code') AS zip_code,
       max(value) FILTER (column_name = 'country') AS country,
       NOT bool_or(unreadable) AS readable
FROM typed_cells
GROUP BY src_pos
