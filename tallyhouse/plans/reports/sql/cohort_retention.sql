-- uses: signed_facts
WITH months AS (
    SELECT dim_account_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           unnest(range(date_diff('month', registration_date, (SELECT max(event_date) FROM signed_facts)) + 1))::INT
               AS months_since
    FROM wh_accounts
), flagged AS (
    SELECT *, EXISTS (FROM signed_facts e WHERE e.dim_account_id = m.dim_account_id
                      AND date_diff('month', cohort_month, event_date) = months_since) AS is_active
    FROM months m
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(*) FILTER (is_active) AS n_active,
       n_active / cohort_size AS retention
FROM flagged GROUP BY cohort_month, months_since
