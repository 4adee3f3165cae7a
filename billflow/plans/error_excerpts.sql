-- Failure messages cut to 4,000 and 300 characters.
SELECT log_id, substring(error, 1, 4000) AS log_excerpt, substring(error, 1, 300) AS summary_excerpt,
       CAST(length(error) AS INTEGER) AS error_length
FROM load_log WHERE error IS NOT NULL
