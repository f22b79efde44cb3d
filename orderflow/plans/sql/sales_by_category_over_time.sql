-- Gross sales per minute window and category over the latest metric versions.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY window_start, sales_channel, category, currency
      ORDER BY batch_id DESC, order_count DESC, gross_sales DESC) AS rn
    FROM metric_log) WHERE rn = 1)
SELECT window_start, category, round(sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))), 2)::DOUBLE AS gross_sales
FROM latest GROUP BY window_start, category
