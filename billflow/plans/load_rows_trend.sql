-- Rows written by successive successful loads and the change from the one before.
SELECT log_id, load_id, target_table, run_id, started_at AT TIME ZONE 'UTC' AS started_at, rows_written, previous_rows,
       rows_written - previous_rows AS change,
       CASE WHEN previous_rows <> 0 THEN (rows_written - previous_rows) / previous_rows::DOUBLE END AS change_ratio
FROM (SELECT *, lag(rows_written) OVER (PARTITION BY load_id ORDER BY started_at, log_id) AS previous_rows
      FROM load_log WHERE state = 'SUCCEEDED' AND rows_written IS NOT NULL)
