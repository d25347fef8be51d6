SELECT row_id, driver_id, nric, birth,
       CASE WHEN nric IS NULL THEN 'Missing NRIC' WHEN birth IS NULL THEN 'Missing birth date' END AS remarks
FROM drivers
