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
stats AS (
    SELECT l.upload_id, count(*) AS n,
           count(DISTINCT (CASE WHEN fields[r.customer_id_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.customer_id_pos] END)) AS customers,
           count(*) FILTER (WHERE (CASE WHEN fields[r.customer_id_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.customer_id_pos] END) IS NULL) / count(*) AS s1,
           count(*) FILTER (WHERE (CASE WHEN fields[r.date_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.date_pos] END) IS NULL) / count(*) AS s2,
           count(*) FILTER (WHERE (CASE WHEN fields[r.amount_pos] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE fields[r.amount_pos] END) IS NULL) / count(*) AS s3
    FROM upload_lines l JOIN roles r USING (upload_id) GROUP BY l.upload_id
),
j AS (
    SELECT r.upload_id, coalesce(s.n, 0) AS n, coalesce(s.customers, 0) AS customers, s.s1, s.s2, s.s3,
           list_filter(['customer_id', 'date', 'amount'], lambda x: (x = 'customer_id' AND r.customer_id_pos IS NULL)
                OR (x = 'date' AND r.date_pos IS NULL) OR (x = 'amount' AND r.amount_pos IS NULL)) AS missing_roles
    FROM roles r LEFT JOIN stats s USING (upload_id)
),
sc AS (
    SELECT *, greatest(0.0, 10.0 - CASE WHEN n < 50 THEN 2 ELSE 0 END - CASE WHEN customers < 10 THEN 2 ELSE 0 END
        - CASE WHEN coalesce(s1, 0) > 0.2 THEN 1 WHEN coalesce(s1, 0) > 0.05 THEN 0.5 ELSE 0 END
        - CASE WHEN coalesce(s2, 0) > 0.2 THEN 1 WHEN coalesce(s2, 0) > 0.05 THEN 0.5 ELSE 0 END
        - CASE WHEN coalesce(s3, 0) > 0.2 THEN 1 WHEN coalesce(s3, 0) > 0.05 THEN 0.5 ELSE 0 END) AS score
    FROM j
)
SELECT upload_id,
       CASE WHEN len(missing_roles) = 0 THEN score >= 5 ELSE false END AS is_valid,
       CASE WHEN len(missing_roles) = 0 THEN score ELSE 10.0 END::DOUBLE AS quality_score,
       n::BIGINT AS row_count,
       CASE WHEN len(missing_roles) = 0 THEN customers END::BIGINT AS customer_count,
       missing_roles
FROM sc
