-- Latest attempt id and attempt count per load and run.
SELECT load_id, run_id, max(log_id) AS log_id, count(*) AS attempts
FROM load_log GROUP BY load_id, run_id
