-- Average risk score and number of stored insights.
SELECT avg(risk_score)::DOUBLE AS avg_risk_score, count(*)::BIGINT AS insight_count FROM anomaly_insights
