-- Rule-based risk score and level for every anomaly feed row.
WITH feed AS (SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM fact_events WHERE is_anomaly UNION ALL SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM error_events),
scored AS (SELECT *, least(35
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%non_positive_quantity%' THEN 35 ELSE 0 END
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%high_quantity%' OR coalesce(quantity, 0) >= 20 THEN 25 ELSE 0 END
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%high_value%' OR (coalesce(order_amount, 0) >= 5000 AND NOT isnan(coalesce(order_amount, 0))) THEN 30 ELSE 0 END
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%mismatch%' OR lower(coalesce(anomaly_reason, '')) LIKE '%quality%' THEN 20 ELSE 0 END, 100)::INTEGER AS risk_score FROM feed)
SELECT order_id, anomaly_reason, quantity, order_amount, risk_score,
       CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 55 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM scored
