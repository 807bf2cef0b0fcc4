-- DuckDB statement of the same result, over the tables as views.
WITH clean AS (
    SELECT customer_id, transaction_date AS date
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
),
active AS (SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month FROM clean),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month),
counts AS (
    SELECT f.cohort_month, (date_diff('month', f.cohort_month, a.month))::INTEGER AS months_since, count(*) AS active_customers
    FROM active a JOIN first f USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, s.cohort_customers, c.active_customers,
       c.active_customers / s.cohort_customers AS retention_rate
FROM counts c JOIN sizes s USING (cohort_month)
