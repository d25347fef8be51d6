WITH held AS (
    SELECT row_id, bool_or(licence_status = 'Valid') AS licensed,
           max(expiry) FILTER (licence_status = 'Valid' AND expiry NOT IN ('', 'N.A.')) AS expiry,
           arg_min(licence_status, list_position(
               ['Revoked', 'Suspended', 'Cancelled', 'Application Lapsed', 'Approved to Attend Course',
                'Pending Licence Issuance', 'Application Withdrawn', 'Expired'], licence_status)) AS ranked_status
    FROM eligible_licences
    GROUP BY row_id
)
SELECT d.*, held.expiry, CASE
    WHEN v.remarks IS NOT NULL THEN v.remarks
    WHEN c.outcome IS NULL THEN 'Error'
    WHEN c.remark IS NOT NULL THEN c.remark
    WHEN coalesce(d.type, '') NOT IN ('TAXI', 'PRIVATE_HIRE', 'HOURLY_RENTAL') THEN 'Invalid driver type'
    WHEN c.outcome = 'bad_list' THEN 'Error'
    WHEN held.row_id IS NULL THEN 'No valid record of corresponding license'
    WHEN held.expiry = d.vl_expiry_date THEN NULL
    WHEN held.licensed THEN 'Mismatched expiry'
    ELSE coalesce(held.ranked_status, 'Unknown status found') END AS remarks
FROM drivers d
JOIN validate_roster v ON v.row_id = d.row_id
LEFT JOIN latest_responses r ON r.nric = d.nric AND r.birth = d.birth
LEFT JOIN classify_response c ON c.response_id = r.response_id
LEFT JOIN held ON held.row_id = d.row_id
