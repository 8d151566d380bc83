SELECT * FROM wh_addresses QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY dim_address_id) = 1
