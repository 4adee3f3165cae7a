-- Pooled stored average per peer group and month beside the previous calendar month's.
WITH dedup AS (SELECT DISTINCT * FROM peer_totals),
monthly AS (
    SELECT location_id, category, subcategory, usage_type, yr, mth, yr * 12 + mth AS m,
           CAST(sum(total_usage) * 1000 AS HUGEINT) AS t, sum(n_services) AS n
    FROM dedup GROUP BY location_id, category, subcategory, usage_type, yr, mth
),
avg6 AS (
    -- average in millionths, rounded half away from zero, in integers
    SELECT *, sign(t) * ((abs(t) * 2000 + n) // (2 * n)) AS a FROM monthly
)
SELECT c.location_id, c.category, c.subcategory, c.usage_type, c.yr, c.mth,
       CAST(CAST(c.a AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS peer_avg,
       CAST(CAST(p.a AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS prev_peer_avg,
       CASE WHEN p.a IS NULL OR p.a = 0 OR c.a IS NULL THEN NULL
            ELSE CAST(CAST(sign(c.a) * sign(p.a) * ((abs(CAST(c.a AS HUGEINT)) * 2000000 + abs(p.a))
                                                    // (2 * abs(p.a))) AS DECIMAL(20,0))
                      * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) END AS change_ratio
FROM avg6 c
LEFT JOIN avg6 p
  ON p.location_id = c.location_id AND p.category = c.category
 AND p.subcategory = c.subcategory AND p.usage_type = c.usage_type AND p.m = c.m - 1
