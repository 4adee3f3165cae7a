-- Repeated peer_average rows and their number of copies.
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
),
peer_average AS (
    SELECT CAST(CAST(sign(t.total_usage) * ((abs(CAST(t.total_usage * 1000 AS HUGEINT)) * 2000 + t.n_services) // (2 * t.n_services)) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS peer_avg, o.service_id, o.period_id, o.usage_type
    FROM open_reviews o
    JOIN period_months p ON p.period_id = o.period_id
    JOIN products pr ON pr.service_id = o.service_id
    JOIN addresses ad ON ad.address_id = pr.address_id
    JOIN peer_totals t
      ON t.location_id = ad.location_id AND t.category = o.category
     AND t.subcategory = o.subcategory AND t.usage_type = o.usage_type
     AND t.yr = year(p.attributed) AND t.mth = month(p.attributed)
)
SELECT service_id, period_id, usage_type, peer_avg, count(*) AS copies
FROM peer_average GROUP BY ALL HAVING count(*) > 1
