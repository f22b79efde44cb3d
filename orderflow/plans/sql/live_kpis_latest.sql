-- Trailing-hour KPIs over the latest version of each metric group.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY window_start, sales_channel, category, currency
      ORDER BY batch_id DESC, order_count DESC, gross_sales DESC) AS rn
    FROM metric_log) WHERE rn = 1)
SELECT max(window_end) AS latest_window,
       sum(order_count)::BIGINT AS orders_last_loaded_period,
       sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18)))::DOUBLE AS sales_last_loaded_period,
       avg(avg_order_value) AS avg_order_value,
       sum(anomaly_count)::BIGINT AS anomalies_last_loaded_period
FROM latest
WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR
