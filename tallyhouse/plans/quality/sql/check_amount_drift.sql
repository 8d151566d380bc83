WITH classes AS (
    SELECT acc_currency_code, sign(available_balance_delta) * length(abs(available_balance_delta)::VARCHAR) AS size,
           count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM (SELECT *, false AS is_new FROM wh_transactions UNION ALL SELECT *, true FROM staged_transactions)
    LEFT JOIN wh_accounts USING (dim_account_id)
    GROUP BY ALL
), shares AS (
    SELECT *, new / nullif(sum(new) OVER currency, 0) - old / nullif(sum(old) OVER currency, 0) AS shift
    FROM classes WINDOW currency AS (PARTITION BY acc_currency_code)
)
SELECT acc_currency_code, sum(old)::BIGINT AS n_stored, sum(new)::BIGINT AS n_batch, sum(abs(shift)) / 2 AS distance
FROM shares GROUP BY acc_currency_code
