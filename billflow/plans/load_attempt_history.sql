-- Attempt record of every configured load.
SELECT c.load_id, c.target_table,
       count(l.log_id) AS attempts,
       count(l.log_id) FILTER (WHERE l.state = 'SUCCEEDED') AS succeeded,
       count(l.log_id) FILTER (WHERE l.state = 'FAILED') AS failed,
       count(l.log_id) FILTER (WHERE l.state = 'STARTED') AS unfinished,
       max(l.started_at) FILTER (WHERE l.state = 'SUCCEEDED') AT TIME ZONE 'UTC' AS last_success_at,
       avg(l.duration_seconds) FILTER (WHERE l.state = 'SUCCEEDED') AS avg_success_seconds,
       max(l.rows_written) AS max_rows_written
FROM load_control c LEFT JOIN load_log l ON l.load_id = c.load_id
GROUP BY c.load_id, c.target_table
