-- Full insight record for every anomaly feed row.
WITH feed AS (SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM fact_events WHERE is_anomaly UNION ALL SELECT event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency, sales_channel, anomaly_reason FROM error_events),
scored AS (SELECT *, least(35
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%non_positive_quantity%' THEN 35 ELSE 0 END
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%high_quantity%' OR coalesce(quantity, 0) >= 20 THEN 25 ELSE 0 END
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%high_value%' OR (coalesce(order_amount, 0) >= 5000 AND NOT isnan(coalesce(order_amount, 0))) THEN 30 ELSE 0 END
         + CASE WHEN lower(coalesce(anomaly_reason, '')) LIKE '%mismatch%' OR lower(coalesce(anomaly_reason, '')) LIKE '%quality%' THEN 20 ELSE 0 END, 100)::INTEGER AS risk_score FROM feed),
levelled AS (
  SELECT *, CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 55 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM scored),
built AS (
  SELECT substr(sha256(coalesce(order_id, 'None') || '|' || coalesce(anomaly_reason, 'None')), 1, 32) AS insight_id,
         TIMESTAMPTZ '2026-03-02 00:00:00+00' AS generated_at,
         event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount, currency,
         sales_channel, anomaly_reason, risk_score, risk_level,
         'Order ' || coalesce(order_id, 'None') || ' was flagged for ' ||
           CASE WHEN anomaly_reason IS NULL OR anomaly_reason = '' THEN 'unknown anomaly' ELSE anomaly_reason END ||
           '. The transaction came through the ' || coalesce(sales_channel, 'None') || ' channel in the ' ||
           coalesce(category, 'None') || ' category, with quantity ' || coalesce(quantity::VARCHAR, 'None') ||
           ' and order amount ' || coalesce(order_amount::VARCHAR, 'None') || '. The event is classified as ' ||
           risk_level || ' risk based on transaction size and data quality signals.' AS anomaly_explanation,
         CASE risk_level
           WHEN 'HIGH' THEN 'Review immediately, verify customer/order details, and confirm this is not fraud or test data.'
           WHEN 'MEDIUM' THEN 'Review in the next operations cycle and compare against recent customer/category behavior.'
           ELSE 'Monitor trend volume; no immediate action required unless similar events increase.' END AS recommended_action,
         'rules_based_ai_baseline' AS model_provider
  FROM levelled)
SELECT * FROM built
