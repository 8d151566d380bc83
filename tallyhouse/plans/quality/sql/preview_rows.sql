SELECT src_pos, (row_number() OVER (ORDER BY src_pos))::INT AS head_position,
       (row_number() OVER (ORDER BY client_name NULLS LAST, src_pos))::INT AS sorted_position,
       "substring", client_name, balance_event_date, available_balance_delta
FROM (SELECT * FROM ledger_export ORDER BY src_pos LIMIT 20)
