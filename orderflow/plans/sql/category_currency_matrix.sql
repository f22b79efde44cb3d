-- Orders, gross sales and weighted average per category and currency over the latest metric versions.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY window_start, sales_channel, category, currency
      ORDER BY batch_id DESC, order_count DESC, gross_sales DESC) AS rn
    FROM metric_log) WHERE rn = 1),
agg AS (
  SELECT category, currency, sum(order_count) AS o, sum(TRY_CAST(gross_sales::VARCHAR AS DECIMAL(38,18))) AS s
  FROM latest GROUP BY category, currency)
SELECT category, currency, o::BIGINT AS order_count, round(s, 2)::DOUBLE AS gross_sales,
       CASE WHEN o > 0 THEN ((2 * round(s * 100)::HUGEINT + o) // (2 * o))::DOUBLE / 100 END AS avg_order_value
FROM agg
