-- Row count of each curated table.
SELECT 'fact_events' AS table_name, count(*)::BIGINT AS row_count FROM fact_events
UNION ALL SELECT 'error_events', count(*)::BIGINT FROM error_events
UNION ALL SELECT 'metric_log', count(*)::BIGINT FROM metric_log
UNION ALL SELECT 'anomaly_insights', count(*)::BIGINT FROM anomaly_insights
