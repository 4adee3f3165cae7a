-- Row counts, NULL and repeated keys, and dangling references of the source tables.
SELECT 'work_orders' AS table_name, 'rows' AS check_name, count(*) AS observed FROM work_orders
UNION ALL
SELECT 'work_orders', 'null_key_rows', count(*) FROM work_orders WHERE order_id IS NULL
UNION ALL
SELECT 'work_orders', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM work_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'order_activities' AS table_name, 'rows' AS check_name, count(*) AS observed FROM order_activities
UNION ALL
SELECT 'order_activities', 'null_key_rows', count(*) FROM order_activities WHERE order_activity_id IS NULL
UNION ALL
SELECT 'order_activities', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_activities WHERE order_activity_id IS NOT NULL GROUP BY order_activity_id HAVING count(*) > 1)
UNION ALL
SELECT 'reviews' AS table_name, 'rows' AS check_name, count(*) AS observed FROM reviews
UNION ALL
SELECT 'reviews', 'null_key_rows', count(*) FROM reviews WHERE review_id IS NULL
UNION ALL
SELECT 'reviews', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)
UNION ALL
SELECT 'services' AS table_name, 'rows' AS check_name, count(*) AS observed FROM services
UNION ALL
SELECT 'services', 'null_key_rows', count(*) FROM services WHERE service_id IS NULL
UNION ALL
SELECT 'services', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM services WHERE service_id IS NOT NULL GROUP BY service_id HAVING count(*) > 1)
UNION ALL
SELECT 'products' AS table_name, 'rows' AS check_name, count(*) AS observed FROM products
UNION ALL
SELECT 'products', 'null_key_rows', count(*) FROM products WHERE service_id IS NULL
UNION ALL
SELECT 'products', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products WHERE service_id IS NOT NULL GROUP BY service_id HAVING count(*) > 1)
UNION ALL
SELECT 'addresses' AS table_name, 'rows' AS check_name, count(*) AS observed FROM addresses
UNION ALL
SELECT 'addresses', 'null_key_rows', count(*) FROM addresses WHERE address_id IS NULL
UNION ALL
SELECT 'addresses', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1)
UNION ALL
SELECT 'usage_periods' AS table_name, 'rows' AS check_name, count(*) AS observed FROM usage_periods
UNION ALL
SELECT 'usage_periods', 'null_key_rows', count(*) FROM usage_periods WHERE period_id IS NULL
UNION ALL
SELECT 'usage_periods', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM usage_periods WHERE period_id IS NOT NULL GROUP BY period_id HAVING count(*) > 1)
UNION ALL
SELECT 'billing_periods' AS table_name, 'rows' AS check_name, count(*) AS observed FROM billing_periods
UNION ALL
SELECT 'billing_periods', 'null_key_rows', count(*) FROM billing_periods WHERE billing_period_id IS NULL
UNION ALL
SELECT 'billing_periods', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM billing_periods WHERE billing_period_id IS NOT NULL GROUP BY billing_period_id HAVING count(*) > 1)
UNION ALL
SELECT 'peer_totals' AS table_name, 'rows' AS check_name, count(*) AS observed FROM peer_totals
UNION ALL
SELECT 'peer_totals', 'null_key_rows', count(*) FROM peer_totals WHERE location_id IS NULL OR category IS NULL OR subcategory IS NULL OR usage_type IS NULL OR yr IS NULL OR mth IS NULL
UNION ALL
SELECT 'peer_totals', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM peer_totals WHERE location_id IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL AND usage_type IS NOT NULL AND yr IS NOT NULL AND mth IS NOT NULL GROUP BY location_id, category, subcategory, usage_type, yr, mth HAVING count(*) > 1)
UNION ALL
SELECT 'usage_history' AS table_name, 'rows' AS check_name, count(*) AS observed FROM usage_history
UNION ALL
SELECT 'usage_history', 'null_key_rows', count(*) FROM usage_history WHERE service_id IS NULL OR usage_type IS NULL OR period_id IS NULL
UNION ALL
SELECT 'usage_history', 'repeated_key_rows', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM usage_history WHERE service_id IS NOT NULL AND usage_type IS NOT NULL AND period_id IS NOT NULL GROUP BY service_id, usage_type, period_id HAVING count(*) > 1)
UNION ALL
SELECT 'order_activities', 'orphan_order_id', count(*) FROM order_activities WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM work_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_activities', 'orphan_service_id', count(*) FROM order_activities WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
UNION ALL
SELECT 'reviews', 'orphan_order_activity_id', count(*) FROM reviews WHERE order_activity_id IS NOT NULL AND order_activity_id NOT IN (SELECT order_activity_id FROM order_activities WHERE order_activity_id IS NOT NULL)
UNION ALL
SELECT 'reviews', 'orphan_period_id', count(*) FROM reviews WHERE period_id IS NOT NULL AND period_id NOT IN (SELECT period_id FROM usage_periods WHERE period_id IS NOT NULL)
UNION ALL
SELECT 'products', 'orphan_address_id', count(*) FROM products WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM addresses WHERE address_id IS NOT NULL)
UNION ALL
SELECT 'usage_history', 'orphan_period_id', count(*) FROM usage_history WHERE period_id IS NOT NULL AND period_id NOT IN (SELECT period_id FROM usage_periods WHERE period_id IS NOT NULL)
