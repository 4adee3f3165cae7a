-- Monthly totals per peer group from the latest recorded average of each service, type and period.
WITH latest AS (
    SELECT service_id, usage_type, period_id, avg_usage
    FROM usage_history
    QUALIFY row_number() OVER (PARTITION BY service_id, usage_type, period_id
                               ORDER BY recorded_at DESC, avg_usage DESC NULLS LAST) = 1
), months AS (
    SELECT period_id,
           CASE WHEN day(last_day(start_date) - day(start_date)::INT) < day(end_date) THEN end_date ELSE start_date END AS month
    FROM usage_periods
), totals AS (
    SELECT location_id, category, subcategory, usage_type, year(month)::INT AS yr, month(month)::INT AS mth,
           sum(avg_usage)::DECIMAL(25,3) AS total_usage, count(DISTINCT service_id) AS n_services
    FROM latest JOIN services USING (service_id) JOIN products USING (service_id) JOIN addresses USING (address_id)
         JOIN months USING (period_id)
    WHERE avg_usage IS NOT NULL AND location_id IS NOT NULL AND category IS NOT NULL AND subcategory IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM peer_totals p WHERE p.location_id = t.location_id AND p.category = t.category
                  AND p.subcategory = t.subcategory AND p.usage_type = t.usage_type AND p.yr = t.yr AND p.mth = t.mth) AS stored
FROM totals t
