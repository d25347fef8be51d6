WITH ages AS (
    SELECT *, row_number() OVER (PARTITION BY nric, birth ORDER BY fetched_at DESC, response_id DESC) - 1 AS age
    FROM response_outcomes
), people AS (
    SELECT nric, birth, count(DISTINCT row_id) AS roster_rows, max(fetched_at) AS last_fetched_at,
           coalesce(min(age) FILTER (outcome NOT IN ('error', 'bad_list')), count(DISTINCT response_id)) AS failures
    FROM valid_rows LEFT JOIN ages USING (nric, birth)
    GROUP BY nric, birth
)
SELECT nric, birth,
       CASE WHEN last_fetched_at IS NULL THEN 'never' WHEN failures > 0 THEN 'failed'
            WHEN last_fetched_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 'stale' END AS reason,
       roster_rows, last_fetched_at, failures AS failures_in_a_row
FROM people
WHERE reason IS NOT NULL
