-- Stored insights for review.
SELECT order_id, risk_level, anomaly_reason, anomaly_explanation, recommended_action FROM anomaly_insights
