SELECT src_pos, registration_date, balance_event_date, available_balance, available_balance_delta
FROM ledger_export
WHERE client_name = 'Quorrel Vandisk Payments'
