-- Open reviews: reviews of open quality orders' consumption-review activities.
WITH open_reviews AS (
    SELECT r.review_id, s.service_id, s.service_type, s.category, s.subcategory,
           s.cycle_id, r.period_id, r.usage_type
    FROM reviews r
    JOIN order_activities a
      ON a.order_activity_id = r.order_activity_id AND a.service_id = r.service_id
    JOIN work_orders w ON w.order_id = a.order_id
    JOIN services s ON s.service_id = a.service_id
    WHERE w.status_id = 5 AND a.activity_id = 102010
)
SELECT * FROM open_reviews
