-- The 20 most recently generated insights from the insight view.
SELECT generated_at, event_timestamp, order_id, customer_id, product_id, category, quantity, order_amount,
       currency, sales_channel, anomaly_reason, risk_score, risk_level, anomaly_explanation,
       recommended_action, model_provider
FROM anomaly_insights
ORDER BY generated_at DESC NULLS LAST, order_id ASC NULLS LAST, anomaly_reason ASC NULLS LAST,
         event_timestamp ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
         category ASC NULLS LAST, quantity ASC NULLS LAST, order_amount ASC NULLS LAST, currency ASC NULLS LAST,
         sales_channel ASC NULLS LAST, risk_score ASC NULLS LAST, risk_level ASC NULLS LAST,
         anomaly_explanation ASC NULLS LAST, recommended_action ASC NULLS LAST, model_provider ASC NULLS LAST
LIMIT 20
