-- Event ids stored more than once across the fact and error tables.
WITH tagged AS (
  SELECT event_id, batch_id, 1 AS is_fact FROM fact_events
  UNION ALL
  SELECT event_id, batch_id, 0 FROM error_events)
SELECT event_id, count(*)::BIGINT AS copies, sum(is_fact)::BIGINT AS fact_copies,
       (count(*) - sum(is_fact))::BIGINT AS error_copies, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM tagged
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
