-- DuckDB statement of the same result, over the tables as views.
WITH visits AS (
    SELECT DISTINCT customer_id, transaction_date AS date
    FROM purchases
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
      AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
),
steps AS (
    SELECT date,
           date + INTERVAL 1464 HOURS AS lapse,
           lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS next_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY date) = 1 AS is_first,
           max(date) OVER () AS latest
    FROM visits
),
events AS (
    SELECT date AS moment, 1 AS new, 0 AS churned, 0 AS won FROM steps WHERE is_first
    UNION ALL SELECT lapse, 0, 1, 0 FROM steps WHERE lapse <= latest AND (next_date IS NULL OR next_date >= lapse)
    UNION ALL SELECT next_date, 0, 0, 1 FROM steps WHERE next_date >= lapse
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH))::DATE AS month
    FROM visits
),
monthly AS (
    SELECT month, coalesce(sum(new), 0)::BIGINT AS new_customers, coalesce(sum(churned), 0)::BIGINT AS churned,
           coalesce(sum(won), 0)::BIGINT AS won_back
    FROM months LEFT JOIN events ON date_trunc('month', moment)::DATE = month
    GROUP BY month
),
active AS (
    SELECT *, (sum(new_customers + won_back - churned) OVER (ORDER BY month))::BIGINT AS active_customers FROM monthly
)
SELECT *, churned / nullif(lag(active_customers) OVER (ORDER BY month), 0) AS churn_rate FROM active
