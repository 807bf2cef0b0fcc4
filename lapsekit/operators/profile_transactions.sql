-- DuckDB statement of the same result, over the tables as views.
WITH clean AS (
    SELECT customer_id, transaction_date AS date, amount, product_name AS product
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
)
SELECT count(*) AS total_rows, count(DISTINCT customer_id) AS customers,
       min(date) AS first_date, max(date) AS last_date,
       (epoch_us(max(date)) - epoch_us(min(date))) // 86400000000 AS span_days,
       sum(amount::DECIMAL(38,6))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,6))::DOUBLE / count(*) AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM clean
