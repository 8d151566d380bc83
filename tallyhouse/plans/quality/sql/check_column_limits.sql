-- uses: export_rows as raw_rows, typed_cells
SELECT src_pos, column_name,
       CASE WHEN column_name IN ('client_name', 'email') THEN 255
            WHEN column_name IN ('address', 'city', 'country') THEN 100
            WHEN column_name IN ('substring', 'phone_number', 'preferred_contact_method', 'customer_segment') THEN 50
            WHEN column_name IN ('state_province', 'zip_code') THEN 20
            WHEN column_name = 'acc_currency_code' THEN 10
            ELSE 16 END AS max_size,
       raw_value
FROM typed_cells
WHERE overflows OR (data_type = 'string' AND length(rtrim(value, ' ')) > max_size)
