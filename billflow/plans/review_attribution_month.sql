-- Each open review with its period dates and attributed month.
WITH open_reviews AS (
    SELECT r.review_id, s.service_id, s.service_type, s.category, s.subcategory,
           s.cycle_id, r.period_id, r.usage_type
    FROM reviews r
    JOIN order_activities a
      ON a.order_activity_id = r.order_activity_id AND a.service_id = r.service_id
    JOIN work_orders w ON w.order_id = a.order_id
    JOIN services s ON s.service_id = a.service_id
    WHERE w.status_id = 5 AND a.activity_id = 102010
),
period_months AS (
    SELECT period_id, start_date, end_date,
           CASE WHEN day(last_day(start_date) - CAST(day(start_date) AS INTEGER)) < day(end_date)
                THEN end_date ELSE start_date END AS attributed
    FROM usage_periods
)
SELECT o.review_id, o.service_id, o.period_id, o.usage_type, p.start_date, p.end_date,
       CAST(year(p.attributed) AS INTEGER) AS yr, CAST(month(p.attributed) AS INTEGER) AS mth
FROM open_reviews o JOIN period_months p ON p.period_id = o.period_id
