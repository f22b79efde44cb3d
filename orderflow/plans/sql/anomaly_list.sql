-- Order, reason, channel and amount of every feed row.
WITH feed AS (SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM fact_events WHERE is_anomaly UNION ALL SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM error_events)
SELECT order_id, anomaly_reason, sales_channel, order_amount FROM feed
