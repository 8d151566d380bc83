-- uses: clean_ledger
SELECT row_number() OVER (ORDER BY min(src_pos)) AS dim_address_id,
       client_id, address, city, state_province, zip_code, country
FROM clean_ledger
GROUP BY client_id, address, city, state_province, zip_code, country
