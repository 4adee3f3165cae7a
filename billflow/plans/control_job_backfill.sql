-- Owning job of every control row after the backfill by target name.
SELECT load_id,
       CASE WHEN target_table IN ('peer_average', 'prior_period_average') THEN 'review_averages'
            WHEN target_table IN ('order_precheck_raw', 'product_usage_raw', 'meter_readings_raw',
                                  'order_comments_raw', 'charge_details_raw', 'billing_accounts_raw',
                                  'product_basics_raw', 'pending_quality_orders_raw') THEN 'raw_ingest'
            ELSE job_name END AS job_name
FROM load_control
