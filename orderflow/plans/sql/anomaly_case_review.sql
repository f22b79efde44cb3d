WITH feed AS (
  SELECT event_timestamp, anomaly_reason FROM fact_events WHERE is_anomaly
  UNION ALL SELECT event_timestamp, anomaly_reason FROM error_events)
SELECT insight_id, order_id, customer_id, category, anomaly_reason, risk_level, event_timestamp, order_amount,
  (SELECT count(*) FROM fact_events f WHERE f.customer_id = i.customer_id AND f.event_timestamp >= i.event_timestamp - INTERVAL 3 DAY AND f.event_timestamp < i.event_timestamp),
  (SELECT sum(order_amount::DECIMAL(38, 10))::DOUBLE / count(*) FROM fact_events f WHERE f.customer_id = i.customer_id AND f.event_timestamp >= i.event_timestamp - INTERVAL 3 DAY AND f.event_timestamp < i.event_timestamp),
  (SELECT count(*) FROM fact_events f WHERE f.category = i.category AND f.event_timestamp >= i.event_timestamp - INTERVAL 3 DAY AND f.event_timestamp < i.event_timestamp),
  (SELECT sum(order_amount::DECIMAL(38, 10))::DOUBLE / count(*) FROM fact_events f WHERE f.category = i.category AND f.event_timestamp >= i.event_timestamp - INTERVAL 3 DAY AND f.event_timestamp < i.event_timestamp),
  (SELECT count(*) FROM feed f WHERE f.anomaly_reason = i.anomaly_reason AND f.event_timestamp >= i.event_timestamp - INTERVAL 3 DAY AND f.event_timestamp < i.event_timestamp),
  (SELECT count(*) FROM feed f WHERE f.anomaly_reason = i.anomaly_reason AND f.event_timestamp >= i.event_timestamp - INTERVAL 6 DAY AND f.event_timestamp < i.event_timestamp - INTERVAL 3 DAY)
FROM anomaly_insights i
