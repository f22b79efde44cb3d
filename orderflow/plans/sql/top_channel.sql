-- Leading channel of the trailing hour; ties to the smallest name, NULL last.
SELECT sales_channel, round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2)::DOUBLE AS channel_sales
FROM metric_log
WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY sales_channel
ORDER BY channel_sales DESC, sales_channel ASC NULLS LAST
LIMIT 1
