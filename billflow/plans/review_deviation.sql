-- Open reviews with both averages: prior/peer ratio and its direction (tolerance 0.5).
WITH comparison AS (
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
    peers AS (
        SELECT o.review_id, CAST(CAST(sign(t.total_usage) * ((abs(CAST(t.total_usage * 1000 AS HUGEINT)) * 2000 + t.n_services) // (2 * t.n_services)) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS peer_avg
        FROM open_reviews o
        JOIN period_months p ON p.period_id = o.period_id
        JOIN products pr ON pr.service_id = o.service_id
        JOIN addresses ad ON ad.address_id = pr.address_id
        JOIN peer_totals t
          ON t.location_id = ad.location_id AND t.category = o.category
         AND t.subcategory = o.subcategory AND t.usage_type = o.usage_type
         AND t.yr = year(p.attributed) AND t.mth = month(p.attributed)
    ),
    with_previous AS (
        SELECT o.*,
               (SELECT b.period_id FROM billing_periods b
                WHERE b.cycle_id = o.cycle_id AND b.period_id < o.period_id
                ORDER BY b.closed_on DESC NULLS FIRST, b.period_id DESC LIMIT 1) AS previous_period_id
        FROM open_reviews o
    ),
    priors AS (
        SELECT w.review_id, w.previous_period_id, h.avg_usage AS prior_avg
        FROM with_previous w
        LEFT JOIN usage_history h
          ON h.service_id = w.service_id AND h.usage_type = w.usage_type
         AND h.period_id = w.previous_period_id
    )
    SELECT o.review_id, o.service_id, o.period_id, o.usage_type, p.peer_avg,
           q.previous_period_id, q.prior_avg
    FROM open_reviews o
    LEFT JOIN peers p ON p.review_id = o.review_id
    LEFT JOIN priors q ON q.review_id = o.review_id
),
with_both AS (
    SELECT *, CAST(prior_avg * 1000 AS HUGEINT) AS p, CAST(peer_avg * 1000000 AS HUGEINT) AS q
    FROM comparison WHERE peer_avg IS NOT NULL AND prior_avg IS NOT NULL
),
rated AS (
    SELECT *, CASE WHEN peer_avg = 0 THEN NULL ELSE CAST(CAST(sign(p) * sign(q) * ((abs(p) * 2000000000 + abs(q)) // (2 * abs(q))) AS DECIMAL(38,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) END AS usage_ratio FROM with_both
)
SELECT review_id, service_id, period_id, usage_type, peer_avg, prior_avg, usage_ratio,
       CASE WHEN usage_ratio IS NULL THEN 'no_peer_usage' WHEN usage_ratio > 1.5 THEN 'high'
            WHEN usage_ratio < 0.5 THEN 'low' ELSE 'in_line' END AS direction
FROM rated
