-- Stored insights without their id.
SELECT generated_at, event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount,
       currency, sales_channel, anomaly_reason, risk_score, risk_level, anomaly_explanation,
       recommended_action, model_provider
FROM anomaly_insights
