-- The average recorded last for every service, usage type and period, and how many rows it had.
SELECT service_id, usage_type, period_id,
       first(avg_usage ORDER BY recorded_at DESC, avg_usage DESC NULLS LAST) AS avg_usage,
       max(recorded_at) AS recorded_at, count(*) AS n_rows
FROM usage_history
GROUP BY service_id, usage_type, period_id
