-- DuckDB statement of the same result, over the tables as views.
WITH s AS (
    SELECT count(*) AS rows, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS null_share_customer_id,
           count(*) FILTER (WHERE transaction_date IS NULL) / count(*) AS null_share_date,
           count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) / count(*) AS null_share_amount
    FROM purchases
),
scored AS (
    SELECT *, greatest(0.0, 10.0
        - CASE WHEN rows < 50 THEN 2 ELSE 0 END
        - CASE WHEN customers < 10 THEN 2 ELSE 0 END
        - CASE WHEN null_share_customer_id > 0.2 THEN 1 WHEN null_share_customer_id > 0.05 THEN 0.5 ELSE 0 END
        - CASE WHEN null_share_date > 0.2 THEN 1 WHEN null_share_date > 0.05 THEN 0.5 ELSE 0 END
        - CASE WHEN null_share_amount > 0.2 THEN 1 WHEN null_share_amount > 0.05 THEN 0.5 ELSE 0 END) AS quality_score
    FROM s
)
SELECT rows, customers, null_share_customer_id, null_share_date, null_share_amount,
       quality_score::DOUBLE AS quality_score, quality_score >= 5 AS is_valid
FROM scored
