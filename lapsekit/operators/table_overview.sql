-- DuckDB statement of the same result, over the tables as views.
WITH counts AS (SELECT upload_id, count(*) AS row_count FROM upload_lines GROUP BY upload_id),
head AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS r FROM upload_lines)
SELECT h.upload_id, c.row_count, u.header AS columns, h.line_no,
       [coalesce(CASE WHEN h.fields[i] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE h.fields[i] END, '') for i in generate_series(1, len(u.header))] AS cells
FROM head h JOIN uploads u USING (upload_id) JOIN counts c USING (upload_id)
WHERE h.r <= 5
