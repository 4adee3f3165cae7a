-- usage_history keys holding several rows.
SELECT service_id, usage_type, period_id, count(*) AS n_rows,
       count(DISTINCT avg_usage) + max(CASE WHEN avg_usage IS NULL THEN 1 ELSE 0 END) AS n_values,
       min(avg_usage) AS min_usage, max(avg_usage) AS max_usage
FROM usage_history GROUP BY service_id, usage_type, period_id HAVING count(*) > 1
