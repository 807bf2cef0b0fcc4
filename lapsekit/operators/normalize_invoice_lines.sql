-- DuckDB statement of the same result, over the tables as views.
SELECT InvoiceNo AS transaction_id, CAST(CAST(CustomerID AS HUGEINT) AS VARCHAR) AS customer_id,
       InvoiceDate AS transaction_date, Quantity::DOUBLE * UnitPrice AS amount, Description AS product_name
FROM invoice_lines
WHERE CustomerID IS NOT NULL AND Quantity::DOUBLE * UnitPrice > 0
