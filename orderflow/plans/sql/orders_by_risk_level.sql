-- Rows with an order id per stored risk level.
SELECT risk_level, count(order_id)::BIGINT AS order_count FROM anomaly_insights GROUP BY risk_level
