-- Rows per micro-batch in each curated table.
SELECT 'fact_events' AS table_name, batch_id, count(*)::BIGINT AS row_count FROM fact_events GROUP BY batch_id
UNION ALL
SELECT 'error_events', batch_id, count(*)::BIGINT FROM error_events GROUP BY batch_id
UNION ALL
SELECT 'metric_log', batch_id, count(*)::BIGINT FROM metric_log GROUP BY batch_id
