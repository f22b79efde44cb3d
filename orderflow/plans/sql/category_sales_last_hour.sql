-- Trailing-hour gross sales per category over every logged version.
SELECT category, round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2)::DOUBLE AS category_sales
FROM metric_log
WHERE window_end >= TIMESTAMPTZ '2026-03-02 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY category
