SELECT row_id, driver_id, driver_name, nric, birth, type, car_type,
       CASE WHEN corrected THEN expiry ELSE c.vl_expiry_date END AS vl_expiry_date,
       phone, joined_on, c.vl_expiry_date AS previous_expiry_date, corrected
FROM (SELECT *, remarks IS NOT NULL AND expiry IS NOT NULL AS corrected FROM compliance_check) c
