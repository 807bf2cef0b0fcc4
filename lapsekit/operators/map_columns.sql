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
)
SELECT upload_id, 'customer_id' AS role, customer_id_col AS column_name, customer_id_pos AS position FROM roles
UNION ALL
SELECT upload_id, 'date' AS role, date_col AS column_name, date_pos AS position FROM roles
UNION ALL
SELECT upload_id, 'amount' AS role, amount_col AS column_name, amount_pos AS position FROM roles
UNION ALL
SELECT upload_id, 'product' AS role, product_col AS column_name, product_pos AS position FROM roles
