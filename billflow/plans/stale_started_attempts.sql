-- Attempts still STARTED six hours before 2025-12-31 23:59:59 UTC.
SELECT log_id, load_id, run_id, target_table, started_at AT TIME ZONE 'UTC' AS started_at
FROM load_log
WHERE state = 'STARTED' AND ended_at IS NULL
  AND started_at < TIMESTAMPTZ '2025-12-31 17:59:59+00'
