-- DuckDB statement of the same result, over the tables as views.
WITH visits AS (
    SELECT DISTINCT customer_id, transaction_date AS date
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
),
steps AS (
    SELECT customer_id, date,
           date + INTERVAL 1464 HOURS AS lapse,
           lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS next_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY date) = 1 AS is_first,
           max(date) OVER () AS latest
    FROM visits
)
SELECT customer_id, 'new' AS event, date AS event_time, NULL::TIMESTAMP AS last_purchase FROM steps WHERE is_first
UNION ALL
SELECT customer_id, 'churned', lapse, date FROM steps WHERE lapse <= latest AND (next_date IS NULL OR next_date >= lapse)
UNION ALL
SELECT customer_id, 'won_back', next_date, date FROM steps WHERE next_date >= lapse
