SELECT * FROM response_outcomes
WHERE nric IS NOT NULL AND birth IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nric, birth ORDER BY fetched_at DESC, response_id DESC) = 1
