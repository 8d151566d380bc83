-- uses: signed_facts
WITH quotes AS (
    SELECT translate(trim(currency_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code, *
    FROM exchange_rates WHERE eur_per_unit > 0
), facts AS (
    SELECT translate(trim(a.acc_currency_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code,
           event_date::DATE AS event_day, available_balance_delta
    FROM signed_facts LEFT JOIN wh_accounts a USING (dim_account_id)
), rated AS (
    SELECT *, if(code = 'EUR', 1, (SELECT eur_per_unit FROM quotes
                                   WHERE quotes.code = facts.code AND quoted_at::DATE <= event_day
                                   ORDER BY quoted_at DESC, rate_id DESC LIMIT 1)) AS rate
    FROM facts
)
SELECT if(grouping(code) = 1, 'total', 'currency') AS level, code AS currency_code,
       count(*) AS n_facts, count(*) - count(rate) AS n_unconverted,
       coalesce(sum(greatest(euros, 0)), 0) AS positive_flows_eur, coalesce(sum(least(euros, 0)), 0) AS negative_flows_eur
FROM (SELECT *, round(available_balance_delta::DECIMAL(20, 2) * rate, 2) AS euros FROM rated)
GROUP BY ROLLUP (code)
