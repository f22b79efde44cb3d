-- Trailing-hour KPIs over every logged metric version.
SELECT max(window_end) AS latest_window,
       sum(order_count)::BIGINT AS orders_last_loaded_period,
       sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18)))::DOUBLE AS sales_last_loaded_period,
       avg(avg_order_value) AS avg_order_value,
       sum(anomaly_count)::BIGINT AS anomalies_last_loaded_period
FROM metric_log
WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR
