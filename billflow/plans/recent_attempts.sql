-- The ten most recently started attempts.
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, log_id DESC) AS INTEGER) AS ordinal,
       log_id, target_table, query_key, state, duration_seconds, rows_written,
       started_at AT TIME ZONE 'UTC' AS started_at
FROM load_log ORDER BY started_at DESC, log_id DESC LIMIT 10
