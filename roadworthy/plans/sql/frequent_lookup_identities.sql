SELECT nric, birth, count(*) AS log_rows, CAST(sum(log_rows) OVER () AS BIGINT) AS total_rows
FROM registry_responses
WHERE nric IS NOT NULL AND birth IS NOT NULL
GROUP BY nric, birth
QUALIFY log_rows * 500 >= total_rows
