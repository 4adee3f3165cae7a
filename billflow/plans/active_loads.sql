-- Active loads of the review_averages job in execution order.
SELECT CAST(row_number() OVER (ORDER BY run_order ASC NULLS LAST, load_id) AS INTEGER) AS ordinal,
       load_id, target_catalog, target_schema, target_table, load_type, query_key, run_order
FROM load_control WHERE active AND job_name = 'review_averages'
