-- uses: signed_facts
SELECT * FROM signed_facts WHERE dim_account_id IS NOT NULL AND event_date IS NOT NULL
