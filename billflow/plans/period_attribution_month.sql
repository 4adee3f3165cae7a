-- Every consumption period with its attributed month.
WITH period_months AS (
    SELECT period_id, start_date, end_date,
           CASE WHEN day(last_day(start_date) - CAST(day(start_date) AS INTEGER)) < day(end_date)
                THEN end_date ELSE start_date END AS attributed
    FROM usage_periods
)
SELECT u.period_id, u.cycle_id, u.start_date, u.end_date,
       CAST(day(last_day(u.start_date) - CAST(day(u.start_date) AS INTEGER)) AS INTEGER) AS days_left,
       CAST(day(u.end_date) AS INTEGER) AS end_day,
       CAST(year(p.attributed) AS INTEGER) AS yr, CAST(month(p.attributed) AS INTEGER) AS mth
FROM usage_periods u JOIN period_months p ON p.period_id = u.period_id
