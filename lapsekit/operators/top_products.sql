-- DuckDB statement of the same result, over the tables as views.
WITH clean AS (
    SELECT customer_id, transaction_date AS date, amount, product_name AS product
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
),
counts AS (SELECT product, count(*) AS purchase_count FROM clean WHERE product IS NOT NULL GROUP BY product)
SELECT (row_number() OVER (ORDER BY purchase_count DESC, product))::INTEGER AS rank, product, purchase_count,
       (SELECT count(*) FROM counts) AS distinct_products
FROM counts
ORDER BY purchase_count DESC, product
LIMIT 10
