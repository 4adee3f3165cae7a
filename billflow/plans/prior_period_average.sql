-- Stored average of each open review's service for the cycle's previous period.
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
with_previous AS (
    SELECT o.*,
           (SELECT b.period_id FROM billing_periods b
            WHERE b.cycle_id = o.cycle_id AND b.period_id < o.period_id
            ORDER BY b.closed_on DESC NULLS FIRST, b.period_id DESC LIMIT 1) AS previous_period_id
    FROM open_reviews o
)
SELECT h.avg_usage, w.service_id, h.period_id, w.usage_type
FROM with_previous w
JOIN usage_history h
  ON h.service_id = w.service_id AND h.usage_type = w.usage_type
 AND h.period_id = w.previous_period_id
