-- Every logged metric row without window end and batch id.
SELECT window_start, sales_channel, category, currency, order_count, gross_sales, avg_order_value,
       unique_customers, anomaly_count
FROM metric_log
