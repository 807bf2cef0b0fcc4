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
)
SELECT upload_id, line_no, customer_id, date, amount, product FROM typed
