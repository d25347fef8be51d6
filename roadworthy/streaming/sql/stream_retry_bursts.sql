WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER timeline > 600000000 AS follows_gap
    FROM response_outcomes
    WHERE nric IS NOT NULL AND birth IS NOT NULL
    WINDOW timeline AS (PARTITION BY nric, birth ORDER BY fetched_at, response_id)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY nric, birth ORDER BY fetched_at, response_id) AS burst
    FROM gaps
)
SELECT nric, birth, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS lookups,
       count(*) FILTER (outcome = 'error') AS errors, last(outcome ORDER BY fetched_at, response_id) AS last_outcome
FROM numbered
GROUP BY nric, birth, burst
HAVING lookups > 1
