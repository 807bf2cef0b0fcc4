-- DuckDB statement of the same result, over the tables as views.
WITH clean AS (
    SELECT customer_id, transaction_date AS date, amount, product_name AS product
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
)
SELECT customer_id, date, amount, product FROM clean
