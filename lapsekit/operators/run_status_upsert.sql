-- DuckDB statement of the same result, over the tables as views.
WITH e AS (
    SELECT *, CASE status WHEN 'uploaded' THEN 0 WHEN 'configured' THEN 1 WHEN 'running' THEN 2
                          WHEN 'failed' THEN 3 WHEN 'completed' THEN 4 ELSE -1 END AS srank
    FROM run_events
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY event_time DESC, received_at DESC, srank DESC,
                                 coalesce(progress, -1) DESC) AS k
    FROM e
),
attempts AS (
    SELECT upload_id, count(DISTINCT event_time) FILTER (WHERE current_step = 'loading_data') AS attempts
    FROM run_events GROUP BY upload_id
)
SELECT r.upload_id, r.status, r.progress, r.current_step, r.error, r.event_time AS last_event_time, a.attempts
FROM ranked r JOIN attempts a USING (upload_id)
WHERE r.k = 1
