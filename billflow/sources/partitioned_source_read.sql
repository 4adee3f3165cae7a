-- A range-partitioned read returns the table itself.
SELECT order_activity_id, order_id, activity_id, service_id, registered_at, comment
FROM order_activities
