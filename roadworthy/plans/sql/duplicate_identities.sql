SELECT translate(nric, 'abcdefghijklmnopqrstuvwxyz- ' || chr(9) || chr(10) || chr(13), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS clean_nric,
       count(DISTINCT driver_id) AS accounts, min(driver_id) AS first_driver_id,
       count(*) AS roster_rows, count(DISTINCT birth) AS births,
       count(DISTINCT driver_id) FILTER (remarks IS NULL OR remarks = 'Mismatched expiry') AS licensed_accounts
FROM compliance_check
WHERE driver_id IS NOT NULL AND regexp_full_match(clean_nric, '[STFG]\p{Nd}{7}[A-Z]')
GROUP BY clean_nric
HAVING accounts > 1
