SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
FROM (SELECT ['substring', 'client_name', 'birth_date', 'registration_date', 'balance_event_date',
              'available_balance_delta', 'available_balance', 'acc_currency_code', 'email', 'phone_number',
              'is_active', 'preferred_contact_method', 'customer_segment', 'marketing_opt_in', 'address', 'city',
              'state_province', 'zip_code', 'country'] AS names)
