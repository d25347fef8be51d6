SELECT row_id, driver_id, response_id, fetched_at AS checked_at, expiry, remarks
FROM compliance_check c
LEFT JOIN latest_responses r
    ON r.nric = c.nric AND r.birth = c.birth AND c.remarks IS DISTINCT FROM 'Invalid NRIC or DOB'
