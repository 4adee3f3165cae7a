-- Most recently started attempt of each load, ties to the highest log id.
SELECT load_id, log_id, run_id, state, started_at AT TIME ZONE 'UTC' AS started_at,
       ended_at AT TIME ZONE 'UTC' AS ended_at, rows_written
FROM load_log
QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY started_at DESC, log_id DESC) = 1
