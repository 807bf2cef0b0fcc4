-- Each purchase once, with its first load time, its copies and the reason that makes it unusable.
SELECT transaction_id, customer_id, transaction_date,
       CASE WHEN amount = 0 THEN 0.0 ELSE amount END AS amount,
       product_name, category,
       min(ingested_at) AS first_ingested_at,
       count(*) AS copies,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN transaction_date IS NULL THEN 'missing_date'
            WHEN any_value(amount) IS NULL OR isnan(any_value(amount)) OR isinf(any_value(amount)) THEN 'invalid_amount'
            WHEN any_value(amount) < 0 THEN 'negative_amount' END AS reject_reason
FROM purchases
GROUP BY transaction_id, customer_id, transaction_date, CASE WHEN amount = 0 THEN 0.0 ELSE amount END, product_name, category
