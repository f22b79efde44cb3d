-- Totals and leaders for every hour ending from 2026-02-23 01:00 to 2026-03-02 00:00 UTC.
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-23 01:00:00+00', TIMESTAMPTZ '2026-03-02 00:00:00+00', INTERVAL 1 HOUR)) AS hour_end),
facts AS (
  SELECT to_timestamp((epoch_us(event_timestamp) // 3600000000) * 3600 + 3600) AS hour_end, order_amount, is_anomaly
  FROM fact_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-02-23 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-03-02 00:00:00+00'),
totals AS (
  SELECT hour_end, count(*) AS n, sum(TRY_CAST(order_amount::VARCHAR AS DECIMAL(38,18))) AS s,
         count(*) FILTER (WHERE is_anomaly) AS anomalies
  FROM facts GROUP BY hour_end),
metrics AS (
  SELECT to_timestamp((epoch_us(window_end) // 3600000000) * 3600 + 3600) AS hour_end, category, sales_channel, gross_sales
  FROM metric_log
  WHERE window_end >= TIMESTAMPTZ '2026-02-23 00:00:00+00' AND window_end < TIMESTAMPTZ '2026-03-02 00:00:00+00'),
cat AS (
  SELECT hour_end, category, row_number() OVER (PARTITION BY hour_end ORDER BY round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2) DESC, category ASC NULLS LAST) AS rn
  FROM metrics GROUP BY hour_end, category),
chan AS (
  SELECT hour_end, sales_channel, row_number() OVER (PARTITION BY hour_end ORDER BY round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2) DESC, sales_channel ASC NULLS LAST) AS rn
  FROM metrics GROUP BY hour_end, sales_channel)
SELECT h.hour_end, coalesce(t.n, 0)::BIGINT AS total_orders, round(t.s, 2)::DOUBLE AS total_sales,
       CASE WHEN t.n > 0 THEN ((2 * round(t.s * 100)::HUGEINT + t.n) // (2 * t.n))::DOUBLE / 100 END AS avg_order_value,
       coalesce(t.anomalies, 0)::BIGINT AS anomaly_count, c.category AS top_category, k.sales_channel AS top_channel
FROM hours h
LEFT JOIN totals t ON t.hour_end = h.hour_end
LEFT JOIN cat c ON c.hour_end = h.hour_end AND c.rn = 1
LEFT JOIN chan k ON k.hour_end = h.hour_end AND k.rn = 1
