WITH active AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (
        SELECT DISTINCT customer_id, date_trunc('month', order_day)::DATE AS month
        FROM timed_lake_orders WHERE order_day IS NOT NULL
    )
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY ALL
) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
