-- Open reviews per location, category and order age at 2025-12-31 23:59:59 UTC.
WITH open_reviews AS (
    SELECT w.created_at, s.category, loc.location_id
    FROM reviews r
    JOIN order_activities a
      ON a.order_activity_id = r.order_activity_id AND a.service_id = r.service_id
    JOIN work_orders w ON w.order_id = a.order_id
    JOIN services s ON s.service_id = a.service_id
    LEFT JOIN (SELECT pr.service_id, ad.location_id
               FROM products pr JOIN addresses ad ON ad.address_id = pr.address_id) loc
      ON loc.service_id = s.service_id
    WHERE w.status_id = 5 AND a.activity_id = 102010
),
aged AS (
    SELECT *, DATE '2025-12-31' - CAST(created_at AS DATE) AS age FROM open_reviews
)
SELECT location_id, category,
       CASE WHEN age < 0 THEN 'not_yet_created' WHEN age <= 7 THEN '0-7d'
            WHEN age <= 30 THEN '8-30d' WHEN age <= 90 THEN '31-90d' ELSE '91d+' END AS age_bucket,
       count(*) AS reviews, min(created_at) AT TIME ZONE 'UTC' AS oldest_created_at
FROM aged GROUP BY ALL
