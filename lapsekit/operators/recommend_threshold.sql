-- DuckDB statement of the same result, over the tables as views.
WITH clean AS (
    SELECT customer_id, transaction_date AS date, amount, product_name AS product
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
),
gaps AS (
    SELECT (epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY customer_id ORDER BY date))) // 86400000000 AS gap
    FROM clean
),
q AS (
    SELECT quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.75) AS p75, quantile_cont(gap, 0.9) AS p90,
           quantile_cont(gap, 0.95) AS p95, quantile_cont(gap, 0.8) AS p80
    FROM gaps WHERE gap IS NOT NULL
)
SELECT p50, p75, p90, p95, (CASE WHEN p80 IS NULL THEN 60 ELSE least(greatest(floor(p80), 30), 180) END)::INTEGER AS recommended_days FROM q
