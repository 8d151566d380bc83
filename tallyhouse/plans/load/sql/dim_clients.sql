-- uses: clean_ledger
SELECT DISTINCT client_id, account_holder AS name, birth_date, email, phone_number, is_active,
                preferred_contact_method, customer_segment, marketing_opt_in
FROM clean_ledger
