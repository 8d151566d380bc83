SELECT * FROM ledger_export
