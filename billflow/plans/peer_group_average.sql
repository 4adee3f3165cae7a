-- Average usage per service for every stored peer-group month.
SELECT location_id, category, subcategory, usage_type, yr, mth, CAST(CAST(sign(t.total_usage) * ((abs(CAST(t.total_usage * 1000 AS HUGEINT)) * 2000 + t.n_services) // (2 * t.n_services)) AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS peer_avg
FROM peer_totals t
