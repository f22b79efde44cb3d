-- The newest 100 unexplained feed rows in a total order.
WITH feed AS (SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM fact_events WHERE is_anomaly UNION ALL SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM error_events)
SELECT * FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM anomaly_insights i WHERE i.order_id = f.order_id)
ORDER BY event_timestamp DESC NULLS LAST, order_id ASC NULLS LAST, anomaly_reason ASC NULLS LAST,
         customer_id ASC NULLS LAST, product_id ASC NULLS LAST, category ASC NULLS LAST, quantity ASC NULLS LAST,
         order_amount ASC NULLS LAST, currency ASC NULLS LAST, sales_channel ASC NULLS LAST
LIMIT 100
