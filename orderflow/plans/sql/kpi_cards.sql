-- Trailing-hour KPI cards over the latest metric versions, no slicing; average weighted by orders.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY window_start, sales_channel, category, currency
      ORDER BY batch_id DESC, order_count DESC, gross_sales DESC) AS rn
    FROM metric_log) WHERE rn = 1),
agg AS (
  SELECT sum(order_count) AS o, sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))) AS s, sum(anomaly_count) AS a
  FROM latest WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR)
SELECT coalesce(o, 0)::BIGINT AS order_count, coalesce(round(s, 2)::DOUBLE, 0.0) AS gross_sales,
       CASE WHEN o > 0 THEN ((2 * round(s * 100)::HUGEINT + o) // (2 * o))::DOUBLE / 100 END AS avg_order_value,
       coalesce(a, 0)::BIGINT AS anomaly_count
FROM agg
