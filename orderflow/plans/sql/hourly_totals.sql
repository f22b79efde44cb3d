-- Trailing-hour totals from the fact table; averages by integer cents, rounded half up.
WITH rows AS (
  SELECT order_amount, is_anomaly FROM fact_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR),
agg AS (
  SELECT count(*) AS n, sum(TRY_CAST(order_amount::VARCHAR AS DECIMAL(38,18))) AS s,
         count(*) FILTER (WHERE is_anomaly) AS anomalies
  FROM rows)
SELECT n::BIGINT AS total_orders,
       round(s, 2)::DOUBLE AS total_sales,
       CASE WHEN n > 0 THEN ((2 * round(s * 100)::HUGEINT + n) // (2 * n))::DOUBLE / 100 END AS avg_order_value,
       anomalies::BIGINT AS anomaly_count
FROM agg
