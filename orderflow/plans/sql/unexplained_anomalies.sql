-- Feed rows whose order has no stored insight (a NULL order never matches).
WITH feed AS (SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM fact_events WHERE is_anomaly UNION ALL SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM error_events)
SELECT * FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM anomaly_insights i WHERE i.order_id = f.order_id)
