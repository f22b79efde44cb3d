-- Orders per sales channel over the latest metric versions.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY window_start, sales_channel, category, currency
      ORDER BY batch_id DESC, order_count DESC, gross_sales DESC) AS rn
    FROM metric_log) WHERE rn = 1)
SELECT sales_channel, sum(order_count)::BIGINT AS order_count FROM latest GROUP BY sales_channel
