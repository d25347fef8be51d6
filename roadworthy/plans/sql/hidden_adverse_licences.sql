SELECT c.row_id, c.driver_id,
       arg_min(licence_status, list_position(['Revoked', 'Suspended', 'Cancelled'], licence_status)) AS worst_status,
       count(DISTINCT r.response_id) AS adverse_responses,
       min(r.fetched_at) AS first_seen_at, max(r.fetched_at) AS last_seen_at,
       bool_or(r.response_id IN (SELECT response_id FROM latest_responses)) AS still_listed
FROM compliance_check c JOIN json_licence_extract USING (nric, birth) JOIN response_outcomes r USING (response_id)
WHERE coalesce(remarks, 'Mismatched expiry') = 'Mismatched expiry'
  AND licence_status IN ('Revoked', 'Suspended', 'Cancelled')
GROUP BY c.row_id, c.driver_id
