-- Open reviews without a peer average and the first lookup that fails.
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
flagged AS (
    SELECT o.*,
           EXISTS (SELECT 1 FROM period_months p
                   WHERE p.period_id = o.period_id AND p.start_date IS NOT NULL) AS has_period,
           (SELECT ad.location_id FROM products pr JOIN addresses ad ON ad.address_id = pr.address_id
            WHERE pr.service_id = o.service_id AND ad.location_id IS NOT NULL) AS location_id,
           (SELECT p.attributed FROM period_months p WHERE p.period_id = o.period_id) AS attributed
    FROM open_reviews o
)
SELECT review_id, service_id, period_id, usage_type,
       CASE WHEN NOT has_period THEN 'no_period'
            WHEN location_id IS NULL THEN 'no_location'
            ELSE 'no_peer_row' END AS reason
FROM flagged f
WHERE NOT has_period OR location_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM peer_totals t
                  WHERE t.location_id = f.location_id AND t.category = f.category
                    AND t.subcategory = f.subcategory AND t.usage_type = f.usage_type
                    AND t.yr = year(f.attributed) AND t.mth = month(f.attributed))
