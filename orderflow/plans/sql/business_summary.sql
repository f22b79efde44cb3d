-- One-row summary of the trailing hour with totals, leaders and a sentence.
WITH rows AS (
  SELECT order_amount, is_anomaly FROM fact_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR),
agg AS (
  SELECT count(*) AS n, sum(TRY_CAST(order_amount::VARCHAR AS DECIMAL(38,18))) AS s,
         count(*) FILTER (WHERE is_anomaly) AS anomalies
  FROM rows),
sales AS (
  SELECT n::BIGINT AS total_orders, round(s, 2)::DOUBLE AS total_sales,
         CASE WHEN n > 0 THEN ((2 * round(s * 100)::HUGEINT + n) // (2 * n))::DOUBLE / 100 END AS avg_order_value,
         anomalies::BIGINT AS anomaly_count
  FROM agg),
recent AS (
  SELECT * FROM metric_log WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR),
top_category AS (
  SELECT category FROM recent GROUP BY category
  ORDER BY round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2) DESC, category ASC NULLS LAST LIMIT 1),
top_channel AS (
  SELECT sales_channel FROM recent GROUP BY sales_channel
  ORDER BY round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2) DESC, sales_channel ASC NULLS LAST LIMIT 1)
SELECT TIMESTAMPTZ '2026-03-02 00:00:00+00' AS generated_at,
       'In the last hour, the platform processed ' || coalesce(total_orders::VARCHAR, '0') ||
       ' orders with total sales of ' || coalesce(printf('%.2f', total_sales::DECIMAL(38,2)), '0') ||
       '. Average order value was ' || coalesce(printf('%.2f', avg_order_value::DECIMAL(38,2)), '0') ||
       '. The top category was ' || coalesce(c.category, 'n/a') ||
       ' and the leading channel was ' || coalesce(h.sales_channel, 'n/a') ||
       '. Detected anomaly count was ' || coalesce(anomaly_count::VARCHAR, '0') || '.' AS business_summary,
       total_orders, total_sales, avg_order_value, anomaly_count,
       c.category AS top_category, h.sales_channel AS top_channel
FROM sales LEFT JOIN top_category c ON TRUE LEFT JOIN top_channel h ON TRUE
