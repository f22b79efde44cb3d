-- Leading category of the trailing hour; ties to the smallest name, NULL last.
SELECT category, round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2)::DOUBLE AS category_sales
FROM metric_log
WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY category
ORDER BY category_sales DESC, category ASC NULLS LAST
LIMIT 1
