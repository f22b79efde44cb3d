-- The report views over the curated tables, in Spark SQL ({names} stand for tables and column lists).
CREATE OR REPLACE VIEW {marts}.vw_sales_trends AS SELECT {trend_columns} FROM {metric_log};

CREATE OR REPLACE VIEW {marts}.vw_anomaly_events AS
SELECT {feed_columns} FROM {facts} WHERE is_anomaly UNION ALL SELECT {feed_columns} FROM {errors};

CREATE OR REPLACE VIEW {marts}.vw_ai_anomaly_insights AS SELECT {insight_columns} FROM {insights};

CREATE OR REPLACE VIEW {marts}.vw_realtime_kpis AS
SELECT max(window_end) AS latest_window,
       sum(order_count) AS orders_last_loaded_period,
       CAST(sum(try_cast(gross_sales AS DECIMAL(38, 18))) AS DOUBLE) AS sales_last_loaded_period,
       CAST(try_divide(sum(try_cast(avg_order_value AS DECIMAL(38, 18))), CAST(count(avg_order_value) AS DECIMAL(20, 0))) AS DOUBLE) AS avg_order_value,
       sum(anomaly_count) AS anomalies_last_loaded_period
FROM {metric_log} WHERE window_end >= current_timestamp() - INTERVAL 1 HOUR;

CREATE OR REPLACE VIEW {marts}.vw_ai_business_summary AS
WITH orders AS (
  SELECT is_anomaly, try_cast(order_amount AS DECIMAL(38, 18)) AS amount
  FROM {facts} WHERE event_timestamp >= current_timestamp() - INTERVAL 1 HOUR),
recent AS (
  SELECT category, sales_channel, try_cast(gross_sales AS DECIMAL(38, 18)) AS sales
  FROM {metric_log} WHERE window_end >= current_timestamp() - INTERVAL 1 HOUR),
totals AS (
  SELECT count(*) AS total_orders,
         CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales,
         CAST(round(try_divide(sum(amount), CAST(count(amount) AS DECIMAL(20, 0))), 2) AS DOUBLE) AS avg_order_value,
         count_if(is_anomaly) AS anomaly_count,
         (SELECT category FROM recent GROUP BY category ORDER BY round(sum(sales), 2) DESC, category NULLS LAST LIMIT 1) AS top_category,
         (SELECT sales_channel FROM recent GROUP BY sales_channel ORDER BY round(sum(sales), 2) DESC, sales_channel NULLS LAST LIMIT 1) AS top_channel
  FROM orders)
SELECT current_timestamp() AS generated_at,
       concat('In the last hour, the platform processed ', total_orders,
              ' orders with total sales of ', coalesce(CAST(CAST(total_sales AS DECIMAL(38, 2)) AS STRING), '0'),
              '. Average order value was ', coalesce(CAST(CAST(avg_order_value AS DECIMAL(38, 2)) AS STRING), '0'),
              '. The top category was ', coalesce(top_category, 'n/a'),
              ' and the leading channel was ', coalesce(top_channel, 'n/a'),
              '. Detected anomaly count was ', anomaly_count, '.') AS business_summary,
       total_orders, total_sales, avg_order_value, anomaly_count, top_category, top_channel
FROM totals
