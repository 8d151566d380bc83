-- uses: clean_ledger
WITH sightings AS (
    SELECT account_holder AS name, balance_event_date AS valid_from, src_pos,
           struct_pack(birth_date, email, phone_number, is_active,
                       preferred_contact_method, customer_segment, marketing_opt_in) AS attributes
    FROM clean_ledger WHERE account_holder IS NOT NULL AND balance_event_date IS NOT NULL
), starts AS (
    SELECT * FROM sightings
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY name ORDER BY valid_from, src_pos DESC)
)
SELECT name, row_number() OVER history AS version_no, attributes.*,
       valid_from, lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY name ORDER BY valid_from, src_pos DESC)
