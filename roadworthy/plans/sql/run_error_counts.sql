WITH diagnosed AS (
    SELECT c.row_id, CASE
        WHEN NOT v.nric_valid THEN 'invalid_nric'
        WHEN NOT v.birth_valid THEN 'invalid_birth'
        WHEN c.remarks IS DISTINCT FROM 'Error' THEN 'none'
        WHEN r.response_id IS NULL THEN 'no_response'
        WHEN coalesce(r.body, '') = '' THEN 'no_body'
        WHEN r.document IS NULL THEN 'not_json'
        WHEN json_type(r.document) <> 'OBJECT' THEN 'not_object'
        WHEN r.outcome = 'error' THEN 'bad_status'
        ELSE 'bad_list' END AS cause
    FROM compliance_check c
    JOIN validate_roster v ON v.row_id = c.row_id
    LEFT JOIN latest_responses r ON r.nric = c.nric AND r.birth = c.birth
)
SELECT DATE '2026-06-30' AS run_date, cause, count(row_id) AS roster_rows, min(row_id) AS first_row_id
FROM (
    SELECT unnest(['invalid_nric', 'invalid_birth', 'none', 'no_response', 'no_body', 'not_json', 'not_object',
                   'bad_status', 'bad_list']) AS cause
) LEFT JOIN diagnosed USING (cause)
GROUP BY cause
