-- Stable insight id: 32 hex digits of SHA-256 over order id, a bar and the reason (NULL as None).
WITH feed AS (SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM fact_events WHERE is_anomaly UNION ALL SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM error_events)
SELECT order_id, anomaly_reason,
       substr(sha256(coalesce(order_id, 'None') || '|' || coalesce(anomaly_reason, 'None')), 1, 32) AS insight_id
FROM feed
