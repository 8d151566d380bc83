SELECT *, count(*) AS n_events
FROM (SELECT "substring", client_name, birth_date, registration_date FROM ledger_export)
WHERE COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN')
GROUP BY ALL
