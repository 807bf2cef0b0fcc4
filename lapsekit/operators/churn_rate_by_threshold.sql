-- DuckDB statement of the same result, over the tables as views.
WITH clean AS (
    SELECT customer_id, transaction_date AS date, amount, product_name AS product
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
),
ref AS (SELECT max(date) AS r FROM clean),
rec AS (SELECT customer_id, (epoch_us(any_value(r)) - epoch_us(max(date))) // 86400000000 AS recency FROM clean, ref GROUP BY customer_id),
t AS (SELECT unnest([30, 45, 60, 90, 120, 180]) AS threshold_days)
SELECT threshold_days::INTEGER AS threshold_days, count(*) FILTER (WHERE recency > threshold_days) AS churned_customers,
       count(*) FILTER (WHERE recency > threshold_days) / count(*) AS churn_rate
FROM t, rec GROUP BY threshold_days
