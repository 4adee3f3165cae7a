-- Every consumption period's attributed month and the month two months earlier.
WITH period_months AS (
    SELECT period_id, start_date, end_date,
           CASE WHEN day(last_day(start_date) - CAST(day(start_date) AS INTEGER)) < day(end_date)
                THEN end_date ELSE start_date END AS attributed
    FROM usage_periods
)
SELECT period_id, CAST(year(attributed) AS INTEGER) AS yr, CAST(month(attributed) AS INTEGER) AS mth,
       CAST(year(date_trunc('month', attributed) - INTERVAL 2 MONTH) AS INTEGER) AS shifted_yr,
       CAST(month(date_trunc('month', attributed) - INTERVAL 2 MONTH) AS INTEGER) AS shifted_mth
FROM period_months
