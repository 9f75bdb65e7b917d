WITH cohorts AS (
    SELECT from_address, min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM transactions
    GROUP BY from_address
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
    count(DISTINCT from_address) AS active_senders, cohort_size,
    active_senders / cohort_size AS retention
FROM transactions JOIN cohorts USING (from_address)
GROUP BY cohort_month, months_since, cohort_size
