-- Every open review with address, product status, the order's comments and the service's stored usage.
SELECT r.review_id, r.service_id, r.period_id, r.usage_type, a.order_id, p.product_status, d.address_text, d.location_id,
       coalesce((SELECT list(c.comment ORDER BY c.registered_at, c.order_activity_id)
                 FROM order_activities c WHERE c.order_id = a.order_id AND c.comment IS NOT NULL), []) AS comments,
       coalesce((SELECT list(h.period_id ORDER BY h.recorded_at, h.period_id, h.avg_usage NULLS FIRST)
                 FROM usage_history h WHERE h.service_id = r.service_id AND h.usage_type = r.usage_type), []) AS usage_periods,
       coalesce((SELECT list(h.avg_usage ORDER BY h.recorded_at, h.period_id, h.avg_usage NULLS FIRST)
                 FROM usage_history h WHERE h.service_id = r.service_id AND h.usage_type = r.usage_type), []) AS usage_values
FROM reviews r
JOIN order_activities a ON a.order_activity_id = r.order_activity_id AND a.service_id = r.service_id AND a.activity_id = 102010
JOIN work_orders o ON o.order_id = a.order_id AND o.status_id = 5
JOIN services s ON s.service_id = r.service_id
LEFT JOIN products p ON p.service_id = r.service_id
LEFT JOIN addresses d ON d.address_id = p.address_id
