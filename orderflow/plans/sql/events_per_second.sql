-- Topic records per broker-time second.
SELECT to_timestamp(epoch_us("timestamp") // 1000000) AS second_start, count(*)::BIGINT AS record_count
FROM order_messages GROUP BY 1
