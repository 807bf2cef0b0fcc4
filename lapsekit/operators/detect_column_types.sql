-- DuckDB statement of the same result, over the tables as views.
WITH cols AS (
    SELECT upload_id, date_format, unnest(generate_series(1, len(header))) AS position, unnest(header) AS column_name FROM uploads
),
cells AS (
    SELECT c.upload_id, c.position, CASE WHEN l.fields[c.position] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A') THEN NULL ELSE l.fields[c.position] END AS v, c.date_format
    FROM cols c JOIN upload_lines l USING (upload_id)
),
stats AS (
    SELECT upload_id, position,
           count(*) FILTER (WHERE v IS NULL) AS nulls,
           count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[+-]?[0-9]+')) AS not_int,
           count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS not_num,
           count(*) FILTER (WHERE v IS NOT NULL AND lower(v) NOT IN ('true', 'false')) AS not_bool,
           count(*) FILTER (WHERE v IS NOT NULL AND (CASE WHEN date_format = '%Y-%m-%dT%H:%M:%S' THEN try_strptime(v, '%Y-%m-%dT%H:%M:%S') WHEN date_format = '%d.%m.%Y' THEN try_strptime(v, '%d.%m.%Y') WHEN date_format = '%m/%d/%Y' THEN try_strptime(v, '%m/%d/%Y') WHEN date_format = '%Y-%m-%d %H:%M:%S' THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') WHEN date_format = '%Y-%m-%d' THEN try_strptime(v, '%Y-%m-%d') WHEN date_format = '%d/%m/%Y' THEN try_strptime(v, '%d/%m/%Y') WHEN date_format = '%Y/%m/%d' THEN try_strptime(v, '%Y/%m/%d') END) IS NULL) AS not_date
    FROM cells GROUP BY upload_id, position
)
SELECT c.upload_id, c.position::INTEGER AS position, c.column_name,
       CASE WHEN s.upload_id IS NULL THEN 'string'
            WHEN s.nulls = 0 AND s.not_int = 0 THEN 'integer'
            WHEN s.not_num = 0 THEN 'float'
            WHEN s.not_bool = 0 THEN 'boolean'
            WHEN s.not_date = 0 THEN 'datetime'
            ELSE 'string' END AS detected_type
FROM cols c LEFT JOIN stats s USING (upload_id, position)
