-- Peer groups with open reviews whose newest stored month is older than one the reviews need.
WITH open_keys AS (
    SELECT ad.location_id, s.category, s.subcategory, r.usage_type,
           CAST(year(p.attributed) * 12 + month(p.attributed) - 1 AS INTEGER) AS m
    FROM reviews r
    JOIN order_activities a
      ON a.order_activity_id = r.order_activity_id AND a.service_id = r.service_id
    JOIN work_orders w ON w.order_id = a.order_id
    JOIN services s ON s.service_id = a.service_id
    JOIN products pr ON pr.service_id = s.service_id
    JOIN addresses ad ON ad.address_id = pr.address_id
    JOIN (SELECT period_id,
                 CASE WHEN day(last_day(start_date) - CAST(day(start_date) AS INTEGER)) < day(end_date)
                      THEN end_date ELSE start_date END AS attributed
          FROM usage_periods) p ON p.period_id = r.period_id
    WHERE w.status_id = 5 AND a.activity_id = 102010 AND p.attributed IS NOT NULL
      AND ad.location_id IS NOT NULL
),
stored AS (
    SELECT location_id, category, subcategory, usage_type, max(yr * 12 + mth - 1) AS s
    FROM peer_totals GROUP BY location_id, category, subcategory, usage_type
),
joined AS (
    SELECT k.*, st.s FROM open_keys k
    LEFT JOIN stored st
      ON st.location_id = k.location_id AND st.category = k.category
     AND st.subcategory = k.subcategory AND st.usage_type = k.usage_type
)
SELECT location_id, category, subcategory, usage_type,
       make_date(CAST(max(m) // 12 AS BIGINT), CAST(max(m) % 12 + 1 AS BIGINT), 1) AS newest_needed_month,
       CASE WHEN max(s) IS NULL THEN NULL
            ELSE make_date(CAST(max(s) // 12 AS BIGINT), CAST(max(s) % 12 + 1 AS BIGINT), 1) END
           AS newest_stored_month,
       CAST(max(m) - max(s) AS INTEGER) AS months_behind,
       count(*) FILTER (WHERE s IS NULL OR m > s) AS reviews_after
FROM joined
GROUP BY location_id, category, subcategory, usage_type
HAVING max(s) IS NULL OR max(m) > max(s)
