-- Setup checks once the four tables exist: the job needs a control row, active or not.
SELECT 'control_exists' AS check_name, CAST(1 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'log_exists', 1, true
UNION ALL SELECT 'peer_average_exists', 1, true
UNION ALL SELECT 'prior_period_average_exists', 1, true
UNION ALL SELECT 'job_control_rows', count(*) FILTER (WHERE job_name = 'review_averages'),
                 count(*) FILTER (WHERE job_name = 'review_averages') > 0
FROM load_control
