-- uses: signed_facts, newest_addresses
SELECT client_id, name, preferred_contact_method, email, phone_number, address, city, zip_code, latest_event
FROM wh_clients
LEFT JOIN newest_addresses USING (client_id)
LEFT JOIN (SELECT client_id, max(event_date) AS latest_event FROM signed_facts GROUP BY client_id) USING (client_id)
WHERE is_active AND marketing_opt_in AND (latest_event >= TIMESTAMP '2023-10-03') IS NOT TRUE
