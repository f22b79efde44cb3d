-- Topic records whose key and value were sent more than once in a partition.
SELECT "partition" AS kafka_partition, "key", count(*)::BIGINT AS copies, count(DISTINCT "offset")::BIGINT AS distinct_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM order_messages
GROUP BY "partition", "key", "value"
HAVING count(*) > 1
