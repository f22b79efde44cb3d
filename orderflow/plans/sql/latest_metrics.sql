-- Latest version of each metric group: highest batch id, then order count, then gross sales.
SELECT window_start, window_end, sales_channel, category, currency, order_count, gross_sales,
       avg_order_value, unique_customers, anomaly_count, batch_id
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY window_start, sales_channel, category, currency
    ORDER BY batch_id DESC, order_count DESC, gross_sales DESC) AS rn
  FROM metric_log)
WHERE rn = 1
