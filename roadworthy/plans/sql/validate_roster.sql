WITH flags AS (
    SELECT row_id, nric, birth,
           coalesce(regexp_full_match(nric, '[STFG]\p{Nd}{7}[A-Z]\n?'), false) AS nric_valid,
           coalesce(regexp_full_match(birth, '(\d\d?| \d)-\d\d?-\d{4}') AND birth NOT LIKE '%0000'
                    AND try_strptime(trim(birth), '%d-%m-%Y') IS NOT NULL, false) AS birth_valid
    FROM drivers
)
SELECT *, CASE WHEN NOT (nric_valid AND birth_valid) THEN 'Invalid NRIC or DOB' END AS remarks
FROM flags
