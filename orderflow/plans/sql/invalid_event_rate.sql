-- Errors over facts plus errors.
WITH f AS (SELECT count(*) AS n FROM fact_events), e AS (SELECT count(*) AS n FROM error_events)
SELECT f.n::BIGINT AS fact_rows, e.n::BIGINT AS error_rows,
       CASE WHEN f.n + e.n > 0 THEN e.n::DOUBLE / (f.n + e.n) END AS invalid_rate
FROM f, e
