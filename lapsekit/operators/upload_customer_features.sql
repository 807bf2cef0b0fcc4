-- DuckDB statement of the same result, over the tables as views.
WITH roles0 AS (
    SELECT *,
        CASE WHEN column_mapping IS NOT NULL
             THEN CASE WHEN list_contains(header, column_mapping.customer_id) THEN column_mapping.customer_id END
             ELSE [h for h in header if contains(lower(h), 'customer_id') OR contains(lower(h), 'customer') OR contains(lower(h), 'cust') OR contains(lower(h), 'client') OR contains(lower(h), 'user_id') OR contains(lower(h), 'userid')][1] END AS customer_id_col,
        CASE WHEN column_mapping IS NOT NULL
             THEN CASE WHEN list_contains(header, column_mapping.date) THEN column_mapping.date END
             ELSE [h for h in header if contains(lower(h), 'date') OR contains(lower(h), 'transaction_date') OR contains(lower(h), 'purchase_date') OR contains(lower(h), 'order_date') OR contains(lower(h), 'created')][1] END AS date_col,
        CASE WHEN column_mapping IS NOT NULL
             THEN CASE WHEN list_contains(header, column_mapping.amount) THEN column_mapping.amount END
             ELSE [h for h in header if contains(lower(h), 'amount') OR contains(lower(h), 'total') OR contains(lower(h), 'value') OR contains(lower(h), 'price') OR contains(lower(h), 'revenue') OR contains(lower(h), 'sales')][1] END AS amount_col,
        CASE WHEN column_mapping IS NOT NULL
             THEN CASE WHEN list_contains(header, column_mapping.product) THEN column_mapping.product END
             ELSE [h for h in header if contains(lower(h), 'product') OR contains(lower(h), 'item') OR contains(lower(h), 'sku') OR contains(lower(h), 'category')][1] END AS product_col
    FROM uploads
),
roles AS (
    SELECT *,
        CASE WHEN customer_id_col IS NOT NULL THEN list_position(header, customer_id_col) END::INTEGER AS customer_id_pos,
        CASE WHEN date_col IS NOT NULL THEN list_position(header, date_col) END::INTEGER AS date_pos,
        CASE WHEN amount_col IS NOT NULL THEN list_position(header, amount_col) END::INTEGER AS amount_pos,
        CASE WHEN product_col IS NOT NULL THEN list_position(header, product_col) END::INTEGER AS product_pos
    FROM roles0
),
typed AS (
    SELECT l.upload_id, l.line_no,
           (CASE WHEN fields[r.customer_id_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.customer_id_pos] END) AS customer_id,
           (CASE WHEN r.date_format = '%Y-%m-%dT%H:%M:%S' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) WHEN r.date_format = '%d.%m.%Y' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), '%d.%m.%Y') WHEN r.date_format = '%m/%d/%Y' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), '%m/%d/%Y') WHEN r.date_format = '%Y-%m-%d %H:%M:%S' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) WHEN r.date_format = '%Y-%m-%d' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), '%Y-%m-%d') WHEN r.date_format = '%d/%m/%Y' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), '%d/%m/%Y') WHEN r.date_format = '%Y/%m/%d' THEN try_strptime((CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END), '%Y/%m/%d') END) AS date,
           (CASE WHEN regexp_full_match(trim((CASE WHEN fields[r.amount_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.amount_pos] END)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN fields[r.amount_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.amount_pos] END)) AS DOUBLE) END) AS amount,
           CASE WHEN r.product_pos IS NOT NULL THEN (CASE WHEN fields[r.product_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.product_pos] END) END AS product,
           r.file_name, r.product_pos IS NOT NULL AS has_product
    FROM upload_lines l JOIN roles r USING (upload_id)
    WHERE r.customer_id_pos IS NOT NULL AND r.date_pos IS NOT NULL AND r.amount_pos IS NOT NULL
),
cleaned AS (
    SELECT * FROM typed
    WHERE (lower(file_name) LIKE '%.csv' OR lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xls') AND customer_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL AND amount >= 0
),
clean AS (SELECT upload_id, customer_id, date, amount, product FROM cleaned),
hp AS (SELECT upload_id, bool_or(has_product) AS has_product FROM cleaned GROUP BY upload_id),
ref AS (SELECT upload_id, max(date) AS r FROM clean GROUP BY upload_id),
gaps AS (
    SELECT upload_id, customer_id,
           (epoch_us(date) - epoch_us(lag(date) OVER (PARTITION BY upload_id, customer_id ORDER BY date))) // 86400000000 AS gap
    FROM clean
),
gap_stats AS (
    SELECT upload_id, customer_id, count(gap) AS gap_n, avg(gap) AS gap_mean, stddev_samp(gap) AS gap_std,
           max(gap) AS gap_max, min(gap) AS gap_min
    FROM gaps GROUP BY upload_id, customer_id
),
months AS (
    SELECT upload_id, customer_id, month(date) AS m, count(*) AS c,
           row_number() OVER (PARTITION BY upload_id, customer_id ORDER BY count(*) DESC, month(date)) AS k
    FROM clean GROUP BY upload_id, customer_id, month(date)
),
products AS (
    SELECT upload_id, customer_id, product, row_number() OVER (PARTITION BY upload_id, customer_id ORDER BY count(*) DESC, product) AS k
    FROM clean WHERE product IS NOT NULL GROUP BY upload_id, customer_id, product
),
agg AS (
    SELECT upload_id, customer_id, any_value(r) AS r, count(*) AS n,
           sum(amount::DECIMAL(38,6)) AS total_dec,
           stddev_samp(amount) AS amount_std, min(amount) AS amount_min, max(amount) AS amount_max,
           min(date) AS first_d, max(date) AS last_d,
           count(*) FILTER (WHERE date >= r - INTERVAL 90 DAY) AS recent_n,
           count(*) FILTER (WHERE date >= r - INTERVAL 180 DAY AND date < r - INTERVAL 90 DAY) AS prior_n,
           count(*) FILTER (WHERE isodow(date) >= 6) AS weekend_n,
           coalesce(sum(amount::DECIMAL(38,6)) FILTER (WHERE date >= r - INTERVAL 90 DAY), 0) AS recent_dec,
           coalesce(sum(amount::DECIMAL(38,6)) FILTER (WHERE date < r - INTERVAL 90 DAY), 0) AS older_dec,
           count(DISTINCT product) AS product_diversity
    FROM clean JOIN ref USING (upload_id) GROUP BY upload_id, customer_id
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY upload_id ORDER BY total_dec) + (count(*) OVER (PARTITION BY upload_id, total_dec) - 1) / 2.0 AS avg_rank,
           count(*) OVER (PARTITION BY upload_id) AS customers
    FROM agg
),
edges AS (
    SELECT upload_id, quantile_cont(total_dec::DOUBLE, 0.0) AS e0, quantile_cont(total_dec::DOUBLE, 0.25) AS e1,
           quantile_cont(total_dec::DOUBLE, 0.5) AS e2, quantile_cont(total_dec::DOUBLE, 0.75) AS e3,
           quantile_cont(total_dec::DOUBLE, 1.0) AS e4
    FROM agg GROUP BY upload_id
),
base AS (
    SELECT a.upload_id, a.customer_id,
           a.n AS purchase_count,
           a.total_dec::DOUBLE AS total_spend,
           a.total_dec::DOUBLE / a.n AS avg_order_value,
           coalesce(a.amount_std, 0.0) AS std_order_value,
           a.amount_min AS min_order_value,
           a.amount_max AS max_order_value,
           (epoch_us(a.r) - epoch_us(a.last_d)) // 86400000000 AS days_since_last_purchase,
           (epoch_us(a.r) - epoch_us(a.first_d)) // 86400000000 AS days_since_first_purchase,
           (epoch_us(a.r) - epoch_us(a.first_d)) // 86400000000 AS customer_age_days,
           coalesce(g.gap_mean, 0.0) AS avg_days_between_purchases,
           CASE WHEN coalesce(g.gap_n, 0) >= 2 THEN g.gap_std ELSE 0.0 END AS std_days_between_purchases,
           coalesce(g.gap_max, 0)::BIGINT AS max_gap_days,
           coalesce(g.gap_min, 0)::BIGINT AS min_gap_days,
           a.n / (((epoch_us(a.last_d) - epoch_us(a.first_d)) // 86400000000) / 30.44 + 1.0) AS purchase_velocity,
           a.recent_n AS recent_3m_purchases,
           a.recent_n - a.prior_n AS purchase_trend,
           CASE WHEN a.recent_n - a.prior_n < 0 THEN 1 ELSE 0 END::INTEGER AS is_declining,
           a.weekend_n / a.n AS weekend_purchase_ratio,
           m.m::INTEGER AS favorite_month,
           CASE WHEN coalesce(g.gap_n, 0) = 0 OR g.gap_mean = 0 THEN 1.0
                WHEN g.gap_n = 1 THEN 0.0
                ELSE 1.0 / (1.0 + g.gap_std / g.gap_mean) END AS purchase_consistency,
           a.product_diversity,
           (a.total_dec::DOUBLE / a.n) * a.n
               / (((epoch_us(a.last_d) - epoch_us(a.first_d)) // 86400000000) / 365.25 + 0.1) * 2.0 AS estimated_clv,
           100.0 * ra.avg_rank / ra.customers AS spend_percentile,
           CASE WHEN e.e0 < e.e1 AND e.e1 < e.e2 AND e.e2 < e.e3 AND e.e3 < e.e4 THEN
                    CASE WHEN a.total_dec::DOUBLE <= e.e1 THEN 1 WHEN a.total_dec::DOUBLE <= e.e2 THEN 2
                         WHEN a.total_dec::DOUBLE <= e.e3 THEN 3 ELSE 4 END
                ELSE CASE WHEN a.total_dec::DOUBLE >= e.e2 THEN 3 ELSE 1 END END::INTEGER AS value_tier,
           a.recent_dec::DOUBLE / (1.0 + a.older_dec::DOUBLE) AS spend_trend_ratio,
           a.recent_dec::DOUBLE AS recent_spend,
           a.older_dec::DOUBLE AS older_spend,
           p.product AS favorite_product,
           CASE WHEN (epoch_us(a.r) - epoch_us(a.last_d)) // 86400000000 > 60 THEN 1 ELSE 0 END::INTEGER AS is_churned
    FROM agg a
    JOIN ranked ra USING (upload_id, customer_id)
    LEFT JOIN gap_stats g USING (upload_id, customer_id)
    LEFT JOIN months m ON m.upload_id = a.upload_id AND m.customer_id = a.customer_id AND m.k = 1
    LEFT JOIN products p ON p.upload_id = a.upload_id AND p.customer_id = a.customer_id AND p.k = 1
    JOIN edges e USING (upload_id)
)
SELECT upload_id, customer_id, purchase_count, total_spend, avg_order_value, std_order_value, min_order_value, max_order_value, days_since_last_purchase, days_since_first_purchase, customer_age_days, avg_days_between_purchases, std_days_between_purchases, max_gap_days, min_gap_days, purchase_velocity, recent_3m_purchases, purchase_trend, is_declining, weekend_purchase_ratio, favorite_month, purchase_consistency, CASE WHEN hp.has_product THEN product_diversity END AS product_diversity, estimated_clv, spend_percentile, value_tier, spend_trend_ratio FROM base JOIN hp USING (upload_id)
