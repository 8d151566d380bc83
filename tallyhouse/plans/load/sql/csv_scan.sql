-- uses: csv_records
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS src_pos,
       present[list_position(header, 'substring')] AS "substring",
       present[list_position(header, 'client_name')] AS client_name,
       present[list_position(header, 'birth_date')] AS birth_date,
       present[list_position(header, 'registration_date')] AS registration_date,
       present[list_position(header, 'balance_event_date')] AS balance_event_date,
       present[list_position(header, 'available_balance_delta')] AS available_balance_delta,
       present[list_position(header, 'available_balance')] AS available_balance,
       present[list_position(header, 'acc_currency_code')] AS acc_currency_code,
       present[list_position(header, 'email')] AS email,
       present[list_position(header, 'phone_number')] AS phone_number,
       present[list_position(header, 'is_active')] AS is_active,
       present[list_position(header, 'preferred_contact_method')] AS preferred_contact_method,
       present[list_position(header, 'customer_segment')] AS customer_segment,
       present[list_position(header, 'marketing_opt_in')] AS marketing_opt_in,
       present[list_position(header, 'address')] AS address,
       present[list_position(header, 'city')] AS city,
       present[list_position(header, 'state_province')] AS state_province,
       present[list_position(header, 'zip_code')] AS zip_code,
       present[list_position(header, 'country')] AS country
FROM (SELECT *, [if(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN'), NULL, f) FOR f IN fields] AS present
      FROM csv_records WHERE well_formed)
